"""Test that every query with a SQL definition returns the same rows as that definition."""

import pyarrow as pa
import pytest

from seqforge.plans.catalog import QUERIES
from seqforge.plans.definitions import SQL_FOLDER, load_sql_definitions
from tests.support import NO_BROADCAST_CONF, assert_same_rows, run_sql, settings

SQL_DEFINITIONS = load_sql_definitions(SQL_FOLDER)

LOOKUP_QUERIES = [
    "loss_by_unknown_tokens",
    "mlp_predict",
    "next_token_decode",
    "stream_scoring",
]
SETTING_SENSITIVE_QUERIES = [
    "dropped_cells",
    "embedding_coverage",
    "epoch_metrics_sink",
    "rejected_lines",
    "stream_scoring",
]


def assert_query_matches_sql(spark, query_name, tables):
    assert_same_rows(
        QUERIES[query_name](spark, tables), run_sql(SQL_DEFINITIONS[query_name], tables)
    )


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_sql_definition(spark, any_tables, name):
    assert_query_matches_sql(spark, name, any_tables)


@pytest.mark.parametrize("name", LOOKUP_QUERIES)
def test_query_matches_sql_with_broadcast_disabled(spark, odd_tables, name):
    with settings(spark, NO_BROADCAST_CONF):
        assert_query_matches_sql(spark, name, odd_tables)


@pytest.mark.parametrize("name", SETTING_SENSITIVE_QUERIES)
def test_result_does_not_depend_on_session_settings(spark, odd_tables, name):
    conf_overrides = {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.session.timeZone": "Asia/Kolkata",
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with settings(spark, conf_overrides):
        assert_query_matches_sql(spark, name, odd_tables)


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_sql_definition_returns_rows_for_edge_case_tables(odd_tables, name):
    assert run_sql(SQL_DEFINITIONS[name], odd_tables).num_rows > 0


@pytest.mark.parametrize("other", [[1.0, 2.1], [1.0, None], [1.0], None])
def test_assert_same_rows_detects_mismatch(spark, other):
    df = spark.createDataFrame([(1, [1.0, 2.0])], "id bigint, vector array<double>")
    expected = pa.table(
        {"id": [1], "vector": pa.array([other], pa.list_(pa.float64()))}
    )
    with pytest.raises(AssertionError):
        assert_same_rows(df, expected)
