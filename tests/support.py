"""Helpers for building inputs and comparing results."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from seqforge.session import BROADCAST_LIMIT_KEY
from seqforge.sources.tables import SCHEMAS

# Force small test inputs to use the query plans intended for large inputs.
NO_BROADCAST_CONF = {
    BROADCAST_LIMIT_KEY: 500,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def fail_first_attempt(df):
    """Return the same rows, injecting a failure at the end of each task's first attempt."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a failure made up for the test")

    return df.mapInArrow(inject_failure, df.schema)


def run_sql(statement, tables_dir):
    """Run a DuckDB statement against a directory of input tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(tables_dir) / f"{name}.parquet"
            if path.exists():
                pattern = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(pattern)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(df, expected):
    """Assert that a DataFrame matches an Arrow table, ignoring row order and float rounding."""
    actual = df.toArrow()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    scalar_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in scalar_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name, actual, expected):
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    assert actual.type == expected.type, name
    left, right = (
        array.drop_null().to_numpy(zero_copy_only=False) for array in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(left, right, rtol=1e-9, atol=1e-11, err_msg=name)
    else:
        np.testing.assert_array_equal(left, right, err_msg=name)
