"""Test reports on small synthetic inputs against hand-computed values."""

import csv
import json
from datetime import datetime, timedelta, timezone

import pytest

from seqforge.errors import NoVectorsError
from seqforge.plans.catalog import QUERIES
from seqforge.sources.lines import with_line_block
from seqforge.sources.tables import SCHEMAS
from seqforge.telemetry.tasks import attribute_tasks_to_epochs
from tests.odd_tables import write_tables
from tests.support import collect_sorted_rows, settings

NAN, INF, MB = float("nan"), float("inf"), 1 << 20


def make_timestamp(milliseconds):
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(
        milliseconds=milliseconds
    )


def make_numbered_lines(*files):
    return [
        (file_id, line_no, line)
        for file_id, file in enumerate(files, 1)
        for line_no, line in enumerate(file, 1)
    ]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query_name, **tables):
        tables_dir = write_tables(tmp_path, dict.fromkeys(SCHEMAS, []) | tables)
        return collect_sorted_rows(QUERIES[query_name](spark, tables_dir))

    return run_report


def make_worker_row(
    round_no, worker_id, examples, weights, velocity=None, first_step=0, losses=None
):
    return 1, round_no, worker_id, 1, examples, first_step, losses, weights, velocity


def make_task_row(
    task_id,
    finish_ms,
    duration_ms,
    failed=False,
    executor="1",
    epoch=1,
    stage=1,
    moved=None,
):
    return (
        1,
        task_id,
        epoch,
        stage,
        executor,
        make_timestamp(finish_ms),
        duration_ms,
        moved,
        moved,
        failed,
    )


def sample(sample_id, time_ms, total_bytes, free_bytes, run_id=1, cpu=0.5):
    return (
        sample_id,
        run_id,
        make_timestamp(time_ms),
        total_bytes,
        free_bytes,
        9 * MB,
        cpu,
        -1.0,
    )


def training_run(run_id, rate=0.01, ended=True):
    return (
        run_id,
        "local",
        "tokens",
        "vectors",
        rate,
        0.9,
        32,
        4,
        make_timestamp(0),
        make_timestamp(9) if ended else None,
    )


def epoch(run_id, epoch_no, loss=1.0, start=0, end=1):
    return (
        run_id,
        epoch_no,
        make_timestamp(start),
        end and make_timestamp(end),
        end and make_timestamp(end),
        loss,
        0.5,
        0.25,
    )


def make_listener_event(kind, **fields):
    event_fields = {name.replace("_", " "): value for name, value in fields.items()}
    return json.dumps({"Event": f"SparkListener{kind}"} | event_fields)


def make_job_start_event(stages, job_group, **extra_properties):
    return make_listener_event(
        "JobStart",
        Stage_IDs=stages,
        Properties={"spark.jobGroup.id": job_group} | extra_properties,
    )


def make_task_end_event(task_id, stage, duration_ms, failed=False, **extra_fields):
    task_info = {
        "Task ID": task_id,
        "Launch Time": 0,
        "Finish Time": duration_ms,
        "Failed": failed,
    }
    return make_listener_event(
        "TaskEnd", Stage_ID=stage, Task_Info=task_info, **extra_fields
    )


def test_parameter_average(report):
    rows = [
        *[make_worker_row(1, 1, 1, [0.0, 4.0], [1.0, 1.0])] * 2,
        make_worker_row(1, 2, 3, [4.0, 0.0], [5.0, 1.0]),
        make_worker_row(1, 3, 0, [9.0, 9.0]),
        make_worker_row(1, 4, 5, [NAN, 9.0]),
        make_worker_row(2, 1, 7, [1.0], [1.0]),
        make_worker_row(2, 2, 2, [2.0, 3.0], [None, 1.0]),
        make_worker_row(3, 1, None, [1.0]),
    ]
    assert report("parameter_average", worker_rounds=rows) == [
        (1, 1, 2, 4, [3.0, 1.0], [4.0, 1.0]),
        (1, 2, 1, 2, [2.0, 3.0], None),
    ]


def test_worker_drift(report):
    rows = [
        make_worker_row(1, n, 1, [value])
        for n, value in enumerate([0.0, 0.0, 0.0, 4.0])
    ]
    rows += [
        make_worker_row(2, 0, 2, [0.0]),
        make_worker_row(2, 1, 2, [0.0]),
        make_worker_row(2, 2, 1, [5.0]),
    ]
    assert report(
        "worker_drift", worker_rounds=[*rows, make_worker_row(3, 0, 1, [1.0])]
    ) == [
        *((1, 1, n, 1.0, 1.0, False) for n in range(3)),
        (1, 1, 3, 3.0, 1.0, False),
        *((1, 2, n, 1.0, 1.0, False) for n in range(2)),
        (1, 2, 2, 4.0, 1.0, True),
    ]


def test_loss_trace(report):
    rows = [
        *[make_worker_row(1, 1, 0, None, None, 8, [9.0, None, 1.0, 9.0])] * 2,
        make_worker_row(1, 2, 1, None, None, 10, [3.0]),
        make_worker_row(1, 3, 1, None, None, 10, [INF]),
        make_worker_row(1, 4, 1, None, None, 0, [NAN]),
        make_worker_row(1, 5, 1, None, None, 20, [None, 1.0]),
        make_worker_row(1, 6, 1, None, None, 30, None),
    ]
    assert report("loss_trace", worker_rounds=rows) == [
        (1, 0, 1, 1, None, None, None),
        (1, 10, 3, 1, 2.0, 1.0, 3.0),
    ]


def test_stage_skew(report):
    rows = [make_task_row(n, 0, ms) for n, ms in enumerate([1, 2, 9, 11, 30])]
    rows += [make_task_row(5, 0, 31, moved=3)] * 2 + [
        make_task_row(6, 0, 999, failed=True)
    ]
    rows += [
        make_task_row(7, 0, 0, epoch=None, stage=2),
        make_task_row(8, 0, 5, failed=True, stage=3),
    ]
    assert report("stage_skew", task_ends=rows) == [
        (1, 1, 6, 10.0, 31, 1, 6.0),
        (1, 2, 1, 0.0, 0, 0, None),
    ]


def test_executor_failures(report):
    rows = [
        make_task_row(1, 10, 1, True),
        make_task_row(2, 20, 2, True),
        make_task_row(3, 20, 4),
        make_task_row(4, 20, 8, True),
    ]
    rows += [rows[0], make_task_row(5, 15, 5, executor="01", epoch=None)]
    assert report("executor_failures", task_ends=rows) == [
        (1, "01", 1, 0, 0.0, 0, 0),
        (1, "1", 4, 3, 0.75, 11, 2),
    ]


def test_epoch_utilization(report):
    rows = [
        make_task_row(1, 10, 10),
        make_task_row(2, 20, 10),
        make_task_row(3, 15, 10, True),
        make_task_row(4, 120_005, 5),
    ]
    rows += [rows[0], make_task_row(5, 999_999, 0), make_task_row(6, 5, 5, epoch=None)]
    assert report("epoch_utilization", task_ends=rows) == [(1, 1, 25, 119_980, 2, 1.4)]


def test_heap_growth(report):
    rows = [
        sample(1, 0, 2 * MB, MB),
        sample(2, 120_000, 5 * MB, MB),
        sample(3, 9, None, 0),
    ]
    rows += [sample(4, 7, MB, MB // 2, run_id=2), sample(5, 7, MB, MB, run_id=2)]
    assert report(
        "heap_growth", resource_samples=[*rows, sample(6, 0, MB, None, run_id=3)]
    ) == [
        (1, 2, 4.0, pytest.approx(1.5)),
        (2, 2, 0.5, None),
    ]


def test_epoch_resource_usage(report):
    epochs = [
        epoch(1, 1, start=0, end=10),
        epoch(1, 2, start=10, end=None),
        epoch(2, 1),
    ]
    samples = [
        sample(1, 0, 8 * MB, MB),
        sample(2, 10, 6 * MB, 0),
        sample(3, 10, 4 * MB, 1),
    ]
    samples += [sample(4, 10**9, 2 * MB, None, cpu=None), sample(5, -1, 9 * MB, 0)]
    assert report(
        "epoch_resource_usage", run_epochs=epochs, resource_samples=samples
    ) == [
        (1, 1, 3, 3, 4, 9, 50.0, -100.0, 7),
        (1, 2, 3, None, 2, 9, None, -100.0, 6),
        (2, 1, 0, None, None, None, None, None, None),
    ]


def test_epoch_phase_costs(report):
    metrics = {
        "Shuffle Read Metrics": {"Remote Bytes Read": 1, "Local Bytes Read": 2},
        "Shuffle Write Metrics": {"Shuffle Bytes Written": 4},
    }
    log = [
        make_job_start_event([1], "epoch-1:fit"),
        make_job_start_event([1, 2], "epoch-1:evaluate"),
        make_job_start_event([3], "epoch-2:fit"),
    ]
    log += [
        make_task_end_event(1, 1, 10, Task_Metrics=metrics),
        make_task_end_event(2, 1, 20, True),
        make_task_end_event(3, 2, 10),
    ]
    log += [
        make_task_end_event(4, 3, 0),
        make_job_start_event([4], "load"),
        make_task_end_event(5, 4, 99),
        make_task_end_event(3, 2, 10),
    ]
    assert report("epoch_phase_costs", event_log_lines=make_numbered_lines(log)) == [
        (1, 1, "evaluate", 1, 0, 10, 0, 0, 0.25),
        (1, 1, "fit", 2, 1, 30, 3, 4, 0.75),
        (1, 2, "fit", 1, 0, 0, 0, 0, None),
    ]


def test_task_attribution_skips_malformed_json_and_reads_epoch_only_from_job_group(
    spark,
):
    log = [
        make_job_start_event([1], "load", **{"seqforge.phase": "epoch-7:fit"}),
        f" {make_task_end_event(1, 1, 5)}\t",
    ]
    log += [
        make_task_end_event(2, 1, 5) + "] junk }",
        make_task_end_event(3, 1, 5, Load=NAN),
        make_task_end_event(4, 1, NAN),
    ]
    log += [
        make_task_end_event(5, 1, 5)[:-1],
        f"{make_task_end_event(6, 1, 5)},{make_task_end_event(7, 1, 5)}] }}",
    ]
    log += [f"[{make_task_end_event(8, 1, 5)}]", f"{make_task_end_event(9, 1, 5)} junk"]
    lines_df = with_line_block(
        spark.createDataFrame(make_numbered_lines(log), SCHEMAS["event_log_lines"])
    )
    assert collect_sorted_rows(
        attribute_tasks_to_epochs(lines_df), "task_id", "epoch", "phase"
    ) == [(1, None, None)]


def test_cache_storage_summary(report):
    def make_block_event(block_id, memory_size, **kwargs):
        sizes = {"Memory Size": memory_size} | (
            {"Disk Size": kwargs["disk"]} if kwargs else {}
        )
        return make_listener_event(
            "BlockUpdated", Block_Updated_Info={"Block ID": block_id} | sizes
        )

    storage_level = {
        "Use Disk": False,
        "Use Memory": True,
        "Deserialized": True,
        "Replication": 2,
    }
    rdd_infos = [
        {
            "RDD ID": 1,
            "Name": name,
            "Number of Partitions": 3,
            "Storage Level": storage_level,
        }
        for name in ("first", "second")
    ]
    log = [
        make_listener_event("JobStart", Stage_Infos=[{"RDD Info": rdd_infos}]),
        make_block_event("broadcast_1", 9),
    ]
    log += [
        make_block_event("rdd_1_0", 5),
        make_block_event("rdd_1_0", 7),
        make_block_event("rdd_1_1", 4),
        make_block_event("rdd_1_1", 0),
    ]
    log += [
        make_block_event("rdd_2_0", 0, disk=6),
        make_block_event("rdd_3_0", 1),
        make_block_event("rdd_3_0", 0),
    ]
    expected_level = "StorageLevel(memory, deserialized, 2 replicas)"
    known_rdd_summary = (
        f"RDD Name: first, ID: 1, StorageLevel: {expected_level}, CachedPartitions: 1, "
    )
    known_rdd_summary += "TotalPartitions: 3, MemorySize: 7, DiskSize: 0"
    unknown_rdd_summary = (
        "RDD Name: null, ID: 2, StorageLevel: null, CachedPartitions: 1, "
    )
    unknown_rdd_summary += "TotalPartitions: null, MemorySize: 0, DiskSize: 6"
    assert report(
        "cache_storage_summary", event_log_lines=make_numbered_lines(log)
    ) == [
        (1, 1, "first", expected_level, 1, 3, 7, 0, known_rdd_summary),
        (1, 2, None, None, 1, None, 0, 6, unknown_rdd_summary),
    ]


def test_settings_leaderboard(report):
    learning_rates = {1: 0.1, 2: 0.1, 3: 0.2, 4: 0.2, 5: 0.3, 6: 0.4}
    runs = [
        *(training_run(*run) for run in learning_rates.items()),
        training_run(7, 0.4, ended=False),
    ]
    losses = {1: 3.0, 2: 1.0, 3: 2.0, 4: 2.0, 5: 2.5, 6: NAN, 7: 0.1}
    epochs = [
        epoch(1, 1, 0.0),
        *(epoch(run_id, 2, loss) for run_id, loss in losses.items()),
    ]
    rows = report("settings_leaderboard", training_runs=runs, run_epochs=epochs)
    assert [(row[1], *row[5:]) for row in rows] == [
        (0.1, 2, 2, 2.0, 2, 1),
        (0.2, 2, 2, 2.0, 3, 1),
        (0.3, 1, 1, 2.5, 5, 3),
        (0.4, 2, 0, None, None, None),
    ]


def test_epoch_report_writes_csv_readable_by_convergence_report(
    spark, report, tmp_path
):
    tables = {
        "training_runs": [training_run(1)],
        "run_epochs": [epoch(1, 1, 2.0, end=10)],
        "task_ends": [make_task_row(1, 5, 2, moved=3), make_task_row(2, 5, 5, True)],
        "resource_samples": [sample(1, 5, 4 * MB, MB)],
    }
    with settings(spark, {"spark.checkpoint.dir": tmp_path / "shared"}):
        report("epoch_report", **tables)
    (csv_path,) = (tmp_path / "shared").rglob("*.csv")
    (csv_row,) = csv.DictReader(csv_path.read_text().splitlines())
    assert len(csv_row) == 17
    assert csv_row.items() >= {
        ("Epoch", "1"),
        ("Timestamp", "1740787200010"),
        ("TrainingLoss", "2.0"),
        ("UsedMemoryMB", "3"),
        ("TotalShuffleReadBytes", "3"),
        ("AvgTaskDuration", "3.5"),
        ("FailedTaskCount", "1"),
        ("ProcessCpuLoad", "50.0"),
    }

    def make_run_lines(*epoch_losses):
        overrides = (
            {"Epoch": n, "Timestamp": 100 * n * n, "TrainingLoss": loss}
            for n, loss in epoch_losses
        )
        return [
            ",".join(csv_row),
            *(
                ",".join(map(str, (csv_row | override).values()))
                for override in overrides
            ),
        ]

    csv_lines = (
        make_run_lines((1, 30), (2, 21), (3, 20), (5, 20))
        + make_run_lines((1, "NaN"))
        + make_run_lines((1, 1), (2, 2))
    )
    assert report("convergence_report", stats_lines=make_numbered_lines(csv_lines)) == [
        (1, 1, 4, 3, 20.0, 2, False, 600.0),
        (1, 2, 1, None, None, None, True, None),
        (1, 3, 2, 1, 1.0, 1, True, 300.0),
    ]


EMBEDDING_LINES = make_numbered_lines(["1,a,1,2", "2,b,1,x,2,,", "3,c,NaN,2", "4,d,1"])
TOKEN_LINES = make_numbered_lines(
    ["a,[1 2 1 2 1],9", "b,[3  9 ],1", "B,[9],1"], ["no tokens"], ["z,[3 1.5],1"]
)


def test_embedding_coverage(report):
    assert report(
        "embedding_coverage", token_lines=TOKEN_LINES, embedding_lines=EMBEDDING_LINES
    ) == [
        (1, 8, 3, 2, 4, 3, 1, 0.625),
        (2, 0, 0, 0, 0, 0, 0, None),
        (3, 1, 1, 1, 0, 0, 0, 0.0),
    ]


def test_missing_embeddings(report):
    assert report(
        "missing_embeddings", token_lines=TOKEN_LINES, embedding_lines=EMBEDDING_LINES
    ) == [
        (3, 2, 2, "b", "unusable", 2 / 9),
        (9, 2, 1, "B", "absent", 2 / 9),
    ]


def test_dropped_cells(report):
    assert report(
        "dropped_cells", token_lines=TOKEN_LINES, embedding_lines=EMBEDDING_LINES
    ) == [
        ("embeddings", 1, 2, 1, "x", 2),
        ("tokens", 1, 2, 1, "", 2),
        ("tokens", 3, 1, 1, "1.5", 1),
    ]


def test_embedding_dim_raises_when_files_have_no_vectors(report):
    with pytest.raises(NoVectorsError, match="no vector"):
        report(
            "embedding_dim", embedding_lines=make_numbered_lines(["id,word,v1", "1,a"])
        )


def test_run_postmortem_counts_work_after_last_healthy_epoch(report):
    log = [
        make_job_start_event([1], "epoch-9:fit"),
        make_task_end_event(2, 1, 999),
        make_task_end_event(7, 1, 40, failed=True),
    ]
    assert report(
        "run_postmortem",
        training_runs=[
            training_run(1),
            training_run(2, ended=False),
            *map(training_run, (3, 4)),
        ],
        run_epochs=[
            *(epoch(1, 1), epoch(1, 2, None), epoch(1, 3), epoch(1, 4)),
            *(
                epoch(2, 1, end=None),
                epoch(3, 1, None),
                epoch(4, 1, -INF),
                epoch(5, 1, NAN),
            ),
        ],
        worker_rounds=[(1, 1, 1, 3, 160, 10, [1.0, None, INF, NAN], None, None)],
        task_ends=[
            make_task_row(1, 0, 5),
            *[make_task_row(2, 0, 20, epoch=2)] * 2,
            make_task_row(3, 0, 7, epoch=None),
        ],
        event_log_lines=make_numbered_lines(log, log),
        resource_samples=[
            *(sample(9, 0, 9 * MB, 0), sample(1, 5, 9 * MB, 0)),
            *(sample(2, 5, 4 * MB, MB), sample(3, 6, MB, None)),
        ],
    ) == [
        (1, False, True, 12, 1, 2, 1, 60, 1 / 3),
        (2, True, False, None, None, 2, 1, 1039, None),
        (4, False, True, None, None, 0, 0, 0, None),
    ]


def test_worker_scaling_uses_smallest_worker_count_as_baseline(report):
    def make_round_row(epoch_no, round_no, worker_id, examples, run_id=1):
        return run_id, round_no, worker_id, epoch_no, examples, 0, None, None, None

    two_worker_rows = [
        *[make_round_row(1, 1, 1, 100)] * 2,
        make_round_row(1, 2, 1, 50),
        make_round_row(1, 2, 2, 50),
        make_round_row(1, 2, 3, 0),
    ]
    four_worker_rows = [
        make_round_row(2, 3, worker_id, 75, run_id)
        for worker_id in range(4)
        for run_id in (1, 2, 3)
    ]
    assert report(
        "worker_scaling",
        training_runs=[training_run(1), training_run(2)],
        run_epochs=[epoch(1, 1, end=100), epoch(1, 3, start=5, end=5)]
        + [epoch(run_id, 2, end=100) for run_id in (1, 2, 3)],
        worker_rounds=[
            *two_worker_rows,
            *four_worker_rows,
            make_round_row(3, 4, 1, 10),
        ],
    ) == [
        ("tokens", 32, 4, 2, 1, 1, 200, 100, 2000.0, 1.0, 1.0),
        ("tokens", 32, 4, 4, 2, 2, 600, 200, 3000.0, 1.5, 0.75),
    ]
