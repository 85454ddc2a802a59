"""Utilities for processing Arrow batches with NumPy in bounded-size slices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from habitmill.llm.arrays import list_sizes, sizes_to_offsets, run_offsets

SLICE_BYTES = 1 << 20
# Fixed per-row overhead, so that slices of empty texts are also bounded.
ROW_BYTES = 256

Batches = Iterable[pa.RecordBatch]


def slice_batches(
    batches: Batches, size_col: str | int, target_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_size`` bytes or list elements in ``size_col``.

    Rows are never split, so memory usage scales with the largest row rather than the partition.
    """
    for batch in batches:
        column = batch.column(size_col)
        if pa.types.is_list(column.type):
            sizes = list_sizes(column)
        else:
            sizes = pc.binary_length(column).fill_null(0).to_numpy()
        for start, stop in pairwise(
            run_offsets(sizes_to_offsets(sizes + ROW_BYTES)[:-1] // target_size)
        ):
            yield batch.slice(start, stop - start)


def align_batches_to_groups(batches: Batches, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches.

    Intended for large numbers of small groups, where one call per group would be too slow.
    """
    pending = None
    for batch in batches:
        if not batch.num_rows:
            continue
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = run_offsets(pending[key].to_numpy())[-2]
        if last_group_start:
            yield pending.slice(0, last_group_start)
            pending = pending.slice(last_group_start)
    if pending is not None:
        yield pending


def columns(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Sequence[pa.Array | np.ndarray]],
    input_cols: Sequence[str],
    output_ddl: str,
    target_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add columns computed one slice at a time, without a shuffle.

    Args:
        compute: Takes one Arrow array per input column and returns one array per output column.
        input_cols: Input column names. The first must hold texts or lists and determines slice size.
        output_ddl: DDL schema of the new columns. Existing columns with the same names are replaced.
    """
    input_fields = df.schema.fields
    new_fields = StructType.fromDDL(output_ddl).fields
    index_by_name = {
        field.name.lower(): index for index, field in enumerate(input_fields)
    }
    input_indices = [
        index_by_name[name.lower()] for name in df.select(*input_cols).columns
    ]
    index_by_name |= {
        field.name.lower(): len(input_fields) + index
        for index, field in enumerate(new_fields)
    }
    output_fields = {
        index: (input_fields + new_fields)[index] for index in index_by_name.values()
    }
    # Use positional column names inside tasks to avoid conflicts with the caller's names.
    schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in output_fields.items()]
    )

    def add_columns(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_indices[0], target_size):
            arrays = [*batch.columns, *compute(*map(batch.column, input_indices))]
            yield pa.record_batch(
                [arrays[index] for index in output_fields], names=schema.names
            )

    positional_df = df.toDF(*(f"c{index}" for index in range(len(input_fields))))
    return positional_df.mapInArrow(add_columns, schema).toDF(
        *(field.name for field in output_fields.values())
    )
