"""Small input tables that cover edge cases.

All rows, including the corrupted lines, are synthetic test data.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seqforge.sources.metrics_csv import METRIC_COLUMNS
from seqforge.sources.tables import SCHEMAS

WIDTH = 3
START = datetime(2025, 3, 15, 23, 0, tzinfo=timezone.utc)

DIRTY_TOKEN_LINES = [
    "tail,[3],2,,",
    "mixed,[4 x  5 ],1",
    "bare,6,1",
    ",[7],1",
    "sign,[+8 -9 007],-0",
    "big,[2147483648 1.5],1",
    "edge,[2147483647 -2147483648],2147483647",
    "loud,[1],2147483648",
    "none,[],1",
    "comma,[1,2],1",
    "space,[1], 2",
    "tab,[1\t2 3],1",
    "digits,[٣ 2],1",
    "next line,[1],1\x85",
    '"quoted",][2][,1',
    "nofreq,[1],",
    "word,tokens,frequency",
    ",,,",
    "",
]
DIRTY_EMBEDDING_LINES = [
    "1,red,0.5,-1.5E-1,.5",
    "2,shifted,1.0,x,2.0",
    "3,,,0.25,0.75,5.",
    "+4,pad, 1.0\t,2d,1.1F,,",
    "005,short,1.0",
    "6,long,1,2,3,4",
    "7,wild,NaN,1,2",
    "8,far,-Infinity,1e999,2",
    "9,spelled,nan,inf,0x1p3,1,2,3",
    "10,zero,0,0,-0.0",
    "40,only unusable,1,2",
    " 11,padded id,1,2,3",
    "x,bad,1.0,2.0,3.0",
    "12,empty,x,y",
    "13,novec",
    "",
]


def write_tables(output_dir, tables):
    """Write lists of row tuples as Parquet input tables. Requires an active Spark session."""
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), f"{output_dir}/{name}.parquet")
    return str(output_dir)


def make_arrow_table(name, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_edge_case_tables():
    rng = random.Random(7)
    return {
        "token_lines": _make_token_lines(rng),
        "embedding_lines": _make_embedding_lines(rng),
        "sequence_tokens": _make_sequence_tokens(rng),
        "token_vectors": _make_token_vectors(rng),
        "model_weights": _make_model_weights(rng),
        "training_runs": _make_training_runs(rng),
        "run_epochs": _make_run_epochs(rng),
        "worker_rounds": _make_worker_rounds(rng),
        "task_ends": _make_task_ends(rng),
        "resource_samples": _make_resource_samples(rng),
        "event_log_lines": _make_event_log_lines(rng),
        "stats_lines": _make_stats_lines(rng),
        "documents": _make_documents(rng),
        "embeddings": [
            (0, None),
            (1, [1.0]),
            *((i, _random_vector(rng)) for i in range(2, 7)),
        ],
    }


def _random_vector(rng, width=WIDTH):
    return [round(rng.gauss(0, 0.5), 3) for _ in range(width)]


def _timestamp_at(seconds):
    return START + timedelta(seconds=seconds)


def _randomly_null(rng, value, null_probability=0.1):
    return None if rng.random() < null_probability else value


def _number_lines(rng, lines_by_file):
    """Assign line numbers with gaps wide enough to spread each file over many blocks."""
    rows = []
    for file_id, lines in lines_by_file.items():
        line_numbers = sorted(rng.sample(range(-70_000, 400_000), len(lines)))
        rows += [(file_id, line_no, line) for line_no, line in zip(line_numbers, lines)]
    return rng.sample(rows, len(rows))


def _with_duplicates(rng, rows):
    all_rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(all_rows, len(all_rows))


def _make_token_lines(rng):
    def make_line():
        ids = " ".join(str(rng.randrange(45)) for _ in range(rng.randint(1, 3)))
        return f"{rng.choice(['a', 'B', 'é', 'ω', ''])},[{ids}],{rng.randrange(99)}"

    long_file = [make_line() for _ in range(300)]
    long_file[40:40] = DIRTY_TOKEN_LINES
    short_files = {
        -3: ["a,[1 2],1"],
        4: [""],
        5: ["a,[1 2 3 4],1"],
        60: ["a,[1 2 3 4 5],1"],
    }
    return _number_lines(
        rng, {0: DIRTY_TOKEN_LINES, 2**63 - 1: long_file} | short_files
    )


def _make_embedding_lines(rng):
    def make_line():
        return ",".join(
            map(str, [rng.randrange(14, 38), rng.choice("wW"), *_random_vector(rng)])
        )

    earlier_lines, later_lines = ([make_line() for _ in range(20)] for _ in range(2))
    unchanged_vector_lines = ["0,zero,0.0,0.0,0.0", "39,renamed,1.0,2.0,3.0"]
    return _number_lines(
        rng,
        {
            9: earlier_lines + DIRTY_EMBEDDING_LINES,
            10: later_lines + unchanged_vector_lines,
        },
    )


def _make_sequence_tokens(rng):
    positions_by_seq = {
        1: range(3900, 4400),
        2: sorted(rng.sample(range(10**5), 60)),
        3: sorted(rng.sample(range(-(10**9), 10**9), 40)),
        4: range(4096 * 4096 - 6, 4096 * 4096 + 6),
        5: [pos for pos in range(-20, 80) if pos % 17],
        **{10 + length: range(length) for length in range(1, 7)},
    }
    rows = [
        (
            seq_id,
            pos,
            _randomly_null(rng, rng.randrange(42), 0.03),
            "w",
            1,
            _timestamp_at(rng.randrange(4400)),
        )
        for seq_id, positions in positions_by_seq.items()
        for pos in positions
    ]
    return _with_duplicates(rng, [*rows, (99, 0, None, None, None, _timestamp_at(0))])


def _make_token_vectors(rng):
    edge_case_vectors = {
        0: [0.0] * WIDTH,
        1: None,
        2: [],
        3: [1.0, 2.0],
        4: [1.0, None, 2.0],
        5: [math.nan, 1.0, 2.0],
        6: [1.0, -math.inf, 2.0],
        37: [2.0, 4.0, 6.0],
        38: [1.0, 2.0, 3.0],
        39: [1.0, 2.0, 3.0],
    }
    valid_rows = [
        (token, _randomly_null(rng, f"w{token}"), _random_vector(rng))
        for token in range(7, 35)
    ]
    return valid_rows + [
        (token, "zero", vector) for token, vector in edge_case_vectors.items()
    ]


def _make_model_weights(rng):
    row_counts = {"W1": 4 * WIDTH, "b1": 1, "W2": WIDTH, "b2": 1, "w3": 1}
    return [
        (
            epoch,
            param,
            row,
            col,
            rng.gauss(0, 0.3),
            _randomly_null(rng, rng.gauss(0, 0.01), 0.3),
        )
        for epoch in (2, 3, 7)
        for param, num_rows in row_counts.items()
        for row in range(-1, num_rows + 1)
        for col in range(WIDTH + 1)
        if rng.random() > 0.1
    ]


def _make_training_runs(rng):
    learning_rates = [0.01, 0.01, 0.00001, 1.0, 250.0, 0.1 + 0.2]
    return [
        (
            run_id,
            "local",
            rng.choice("ab"),
            "e",
            rng.choice(learning_rates),
            0.9,
            32,
            4,
            _timestamp_at(0.0009),
            ended_at,
        )
        for run_id in range(1, 60)
        for ended_at in [_randomly_null(rng, _timestamp_at(run_id + 0.0001), 0.2)]
    ]


def _make_run_epochs(rng):
    rows = []
    for run_id in range(50):
        for epoch in range(1, rng.randint(2, 12 if run_id < 4 else 3)):
            start = rng.choice([rng.randrange(600), rng.randrange(10**6)])
            end = _randomly_null(
                rng,
                _timestamp_at(start + rng.choice([-5, 0, 30, 200, 9000, 10**6])),
                0.2,
            )
            loss = rng.choice(
                [None, math.nan, math.inf, -0.5, 0.0, 0.25, 0.25, rng.random()]
            )
            rows.append(
                (
                    run_id,
                    epoch,
                    _timestamp_at(start),
                    end,
                    end,
                    loss,
                    _randomly_null(rng, 0.0),
                    math.nan,
                )
            )
    return rows


def _make_worker_rounds(rng):
    def make_vector(length):
        invalid_vectors = [
            None,
            [],
            [math.nan] * length,
            [None] * length,
            _random_vector(rng, length + 1),
        ]
        return (
            rng.choice(invalid_vectors)
            if rng.random() < 0.25
            else _random_vector(rng, length)
        )

    rows = [
        (
            run_id,
            round_no,
            worker,
            1,
            num_examples,
            5 * round_no,
            make_vector(5),
            make_vector(3),
            make_vector(3),
        )
        for run_id in range(4)
        for round_no in range(1, 9)
        for worker in range(rng.choice([1, 2, 3, 12]))
        for num_examples in [rng.choice([None, 0, 7, 160, 160, 2**31 - 1])]
    ]
    return _with_duplicates(rng, rows)


def _make_task_ends(rng):
    rows = [
        (
            run_id,
            task_id,
            _randomly_null(rng, rng.randint(1, 4)),
            rng.randrange(6),
            rng.choice(["1", "2", "01"]),
            _timestamp_at(rng.randrange(400) + rng.choice([0, 0.0004])),
            rng.choice(
                [0, 1000, 1000, 2000, rng.randrange(9000), rng.choice([1, 1, 70_000])]
            ),
            _randomly_null(rng, run_id * rng.randrange(10**9), 0.3),
            _randomly_null(rng, run_id * rng.randrange(10**9), 0.3),
            rng.random() < 0.3 * run_id,
        )
        for run_id, num_tasks in enumerate([5, 300, 80, 200])
        for task_id in range(num_tasks)
    ]
    return _with_duplicates(rng, rows)


def _make_resource_samples(rng):
    def random_offset_seconds(run_id):
        return {
            3: 50,
            4: 3600 + rng.uniform(-0.001, 0.001),
            5: 60 * rng.randrange(200),
        }.get(run_id, rng.choice([rng.randrange(900), rng.randrange(2 * 10**6)]))

    return [
        (
            sample_id,
            sample_id % 6,
            _timestamp_at(random_offset_seconds(sample_id % 6)),
            _randomly_null(rng, 10**9),
            _randomly_null(
                rng,
                rng.choice([2 * 10**8, 2 * 10**8 + 1, rng.randrange(11 * 10**8), 0]),
            ),
            _randomly_null(rng, rng.choice([10**9, 10**9, 0])),
            rng.choice([None, -1.0, math.nan, rng.random()]),
            rng.random(),
        )
        for sample_id in range(900)
    ]


def _make_event_log_lines(rng):
    def drop_random_fields(fields):
        return {name: value for name, value in fields.items() if rng.random() > 0.1}

    def make_task_end_event():
        task_info = {"Task ID": rng.randrange(60), "Executor ID": "1", "Launch Time": 5}
        task_info |= {"Finish Time": rng.choice([5, 90]), "Failed": rng.random() < 0.3}
        read_metrics = drop_random_fields(
            {"Remote Bytes Read": rng.randrange(99), "Local Bytes Read": 3}
        )
        metrics = {"Shuffle Read Metrics": read_metrics}
        metrics["Shuffle Write Metrics"] = drop_random_fields(
            {"Shuffle Bytes Written": 2**40}
        )
        fields = {
            "Stage ID": rng.randrange(25),
            "Task Info": drop_random_fields(task_info),
        }
        return "TaskEnd", fields | {"Task Metrics": drop_random_fields(metrics)}

    def make_rdd_info():
        storage_level = {
            flag: rng.random() < 0.5
            for flag in ("Use Disk", "Use Memory", "Deserialized")
        }
        name = rng.choice(["a, b", 'say "x"', "two\nlines"])
        fields = {"RDD ID": rng.randrange(12), "Name": name}
        fields |= {
            "Number of Partitions": 4,
            "Storage Level": drop_random_fields(storage_level) | {"Replication": 2},
        }
        return drop_random_fields(fields)

    def make_job_start_event():
        job_groups = [
            "epoch-1:fit",
            "epoch-01:evaluate",
            "epoch-2:fit",
            "load",
            "epoch-1234567890:fit",
        ]
        return "JobStart", {
            "Stage IDs": rng.sample(range(25), 2),
            "Properties": drop_random_fields(
                {"spark.jobGroup.id": rng.choice(job_groups)}
            ),
            "Stage Infos": [
                drop_random_fields({"RDD Info": [make_rdd_info(), make_rdd_info()]})
                for _ in range(2)
            ],
        }

    def make_block_update_event():
        block_id = rng.choice(
            [f"rdd_{rng.randrange(14)}_{rng.randrange(2)}"] * 5 + ["rdd_1_x"]
        )
        sizes = {"Memory Size": rng.choice([0, 10]), "Disk Size": rng.choice([0, 7])}
        return "BlockUpdated", {
            "Block Updated Info": drop_random_fields({"Block ID": block_id} | sizes)
        }

    def make_executor_event():
        event_type = rng.choice(["ExecutorAdded", "ExecutorRemoved"])
        return event_type, {"Executor ID": rng.choice(["1", "2", "3", "driver"])}

    def make_line():
        event_type, fields = rng.choice(
            [
                make_task_end_event,
                make_task_end_event,
                make_job_start_event,
                make_block_update_event,
                make_executor_event,
            ]
        )()
        text = json.dumps(
            {"Event": f"SparkListener{event_type}"} | drop_random_fields(fields)
        )
        truncated = text[: rng.randrange(len(text))]
        edge_cases = [
            truncated,
            text[:-1],
            text + "x",
            text + text,
            f"[{text}]",
            f" {text} ",
            "",
        ]
        edge_cases.append(text.replace("SparkListener", "Spark\\u004cistener"))
        return rng.choice(edge_cases) if rng.random() < 0.2 else text

    return _number_lines(
        rng, {run_id: [make_line() for _ in range(40 * run_id)] for run_id in (1, 2, 5)}
    )


def _make_stats_lines(rng):
    def make_line():
        loss = rng.choice(
            ["0.5", "0.51", "-.25", "1E-3", "+2.", "7", "NaN", "-Infinity"]
        )
        fields = [str(rng.randint(1, 5)), str(rng.randrange(10**13)), loss, *["1"] * 14]
        if rng.random() < 0.2:
            fields[rng.randrange(17)] = rng.choice(
                ["", " 1", "1d", "1.5", "nan", "9" * 11, "1,1"]
            )
        non_data_lines = [",".join(METRIC_COLUMNS)] * 3 + [
            "Epoch,",
            "epoch,x",
            "Metric,Value",
            "",
        ]
        return rng.choice(non_data_lines) if rng.random() < 0.3 else ",".join(fields)

    return _number_lines(
        rng, {file_id: [make_line() for _ in range(90)] for file_id in (1, 2)}
    )


def _make_documents(rng):
    words = [
        "the",
        "The",
        "été",
        "ÉTÉ",
        "ete",
        "straße",
        "42",
        "x1",
        "ω",
        "漢字",
        "a_b",
        "it's",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(words, k=rng.randrange(40))), lang)
        for doc_id in range(40)
        for lang in [rng.choice(["en", "EN", "de", None])]
    ]
    return [
        *rows,
        (100, None, "fr"),
        (101, "... !", "fr"),
        (102, "just four short words", "es"),
    ]
