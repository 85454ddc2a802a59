"""Helpers for comparing DataFrames with DuckDB query results and with each other."""

from __future__ import annotations

import contextlib
import io
import os
from operator import itemgetter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from habitmill.sources.schemas import LOG_SCHEMAS


def create_local_session(scratch_dir: Path) -> SparkSession:
    """Create a small local SparkSession that stores its files under ``scratch_dir``."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        # Fixed overhead dominates on small inputs; these three settings reduce it.
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "8")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    if spark.conf.get("spark.checkpoint.dir", None) is None:
        spark.sparkContext.setCheckpointDir(str(scratch_dir / "shared"))
    return spark


def get_data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the logs in ``folder``."""
    with duckdb.connect() as connection:
        for log_name in LOG_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {log_name} AS FROM '{folder}/{log_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def sort_rows(data: DataFrame | pa.Table) -> pa.Table:
    """Sort rows by all non-nested columns, using floating-point columns as the last sort keys."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _type_name(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    left = sort_rows(actual)
    right = sort_rows(expected)
    assert left.column_names == right.column_names
    assert list(map(_type_name, left.schema.types)) == list(
        map(_type_name, right.schema.types)
    )
    assert (
        left.num_rows == right.num_rows
    ), f"{left.num_rows} rows instead of {right.num_rows}"
    for name in left.column_names:
        actual_col, expected_col = left[name], right[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"the nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), f"{name} differs"


def index_by_key(df: DataFrame, *keys: str) -> dict:
    """Collect rows into a dict by key, using tuples for composite keys. Keys must be unique."""
    rows = df.collect()
    rows_by_key = {itemgetter(*keys)(row): row for row in rows}
    assert len(rows_by_key) == len(rows), f"{keys} is not a key"
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()
