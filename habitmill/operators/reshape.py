"""Reshaping between long format and wide tables with around a thousand columns.

Spark's ``pivot`` and ``unpivot`` plan one aggregate or projection per output cell, so at this width
planning takes longer than execution. These helpers process a row's cells as a single map or array.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, posexplode, posexplode_outer

from habitmill.functions.expressions import Scalar, literal, literal_array, quoted

Layout = Mapping[str, Sequence[str]]


def pack_cells(
    df: DataFrame, keys: Sequence[str], label_col: str, measure_cols: Iterable[str]
) -> DataFrame:
    """Aggregate to one row per key, with a ``cells`` map from label to a struct of ``measure_cols``.

    ``df`` must have at most one row per key and label, so a group is no larger than its output row.
    """
    entry = f"struct({label_col}, struct({', '.join(map(quoted, measure_cols))}))"
    return df.groupBy(*keys).agg(
        expr(f"map_from_entries(collect_list({entry})) AS cells")
    )


def unpack_cells(
    packed_df: DataFrame, keys: Sequence[str], layout: Layout, fill_zero: bool = False
) -> DataFrame:
    """Expand the maps from ``pack_cells`` into columns named ``<label>_<measure>``.

    Args:
        layout: The measures to select for each label, in column order. Other labels are dropped.
        fill_zero: Whether to fill missing and null cells with 0.
    """
    template = "coalesce({}, 0) AS {}" if fill_zero else "{} AS {}"
    columns = (
        template.format(
            f"cells[{literal(label)}].{quoted(name)}", quoted(f"{label}_{name}")
        )
        for label, names in layout.items()
        for name in names
    )
    return packed_df.selectExpr(*keys, *columns)


def pivot_wide(
    df: DataFrame,
    keys: Sequence[str],
    label_col: str,
    layout: Layout,
    fill_zero: bool = False,
) -> DataFrame:
    """Pivot long-format rows to one wide row per key, using ``pack_cells`` and ``unpack_cells``."""
    measure_cols = dict.fromkeys(name for names in layout.values() for name in names)
    return unpack_cells(
        pack_cells(df, keys, label_col, measure_cols), keys, layout, fill_zero
    )


def feature_names(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the names of a wide table's non-key columns."""
    return [name for name in df.columns if name not in keys]


def name_array(names: Sequence[str]) -> Column:
    """Return an array literal of column names."""
    return expr(f"CAST({literal_array(names)} AS array<string>)")


def cell_array(names: Sequence[str], value_type: str = "double") -> Column:
    """Combine the named columns into an array of ``value_type``."""
    cells = ", ".join(f"CAST({quoted(name)} AS {value_type})" for name in names)
    return expr(f"array({cells})" if names else f"CAST(array() AS array<{value_type}>)")


def melt(df: DataFrame, keys: Sequence[str], value_type: str = "double") -> DataFrame:
    """Unpivot a wide table into rows of keys, ``feature`` and ``value``, keeping null values."""
    names = feature_names(df, keys)
    # posexplode_outer stops Spark from building every array twice, once for an emptiness check.
    explode = posexplode_outer if names else posexplode
    return (
        df.select(*keys, cell_array(names, value_type).alias("cells"))
        .select(*keys, explode("cells").alias("position", "value"))
        .select(
            *keys, get(name_array(names), col("position")).alias("feature"), "value"
        )
    )


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Scalar]]
) -> DataFrame:
    """Create a small DataFrame from literal rows of parameters, such as model weights."""
    row_fields = (
        ", ".join(f"{literal(value)} AS {quoted(name)}" for name, value in row.items())
        for row in rows
    )
    structs_sql = ", ".join(f"struct({fields})" for fields in row_fields)
    return spark.range(1, numPartitions=1).selectExpr(f"inline(array({structs_sql}))")
