"""Shuffling entries that are as many as a corpus has words.

A row per entry would be mostly overhead, so entries travel in *parcels*: rows that hold the bytes
of many. They have to meet in hash buckets that fit a task's memory. A sender gathers a load of them
and packs a parcel for each bucket. A shuffle delivers those, and a local sort lines them up.

A large corpus has millions of buckets, far too many for one load to fill a parcel for each. As in a
radix sort, entries are then dealt in two steps: the sender packs by task, and that task repacks by
its own buckets. This costs each task a second Python worker, and fills the buckets just the same.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from habitmill.llm.arrays import (
    to_list_array,
    to_binary_array,
    run_offsets,
    splitmix64,
    flatten_binary_array,
)
from habitmill.llm.batches import Batches, columns
from habitmill.llm.staging import required_partitions, get_shuffle_partitions

TEXT_BYTES_PER_BUCKET = 16 << 20
LOAD_BYTES = 8 << 20
# A load that is dealt to this many buckets still makes parcels of 2 KB.
MOST_BUCKETS_IN_ONE_STEP = 4096


class BucketSpec(NamedTuple):
    tasks: int
    buckets_per_task: int


class OutgoingBatch(NamedTuple):
    """Entries to send. Those whose 64-bit ``hashes`` agree in the upper half get to one bucket."""

    role: int
    entries: pa.RecordBatch
    hashes: np.ndarray


class ShuffleBatch(NamedTuple):
    """A bounded number of entries. Those of a bucket arrive in the order of their roles."""

    role: int
    entries: pa.RecordBatch


@dataclass(frozen=True)
class ShuffleResult:
    """Entries with the integer columns of ``layout``, lined up bucket by bucket."""

    parcels: DataFrame
    layout: pa.Schema
    spread: BucketSpec

    def answer(
        self,
        reply: Callable[[Iterator[ShuffleBatch]], Iterable[OutgoingBatch]],
        layout: pa.Schema,
    ) -> ShuffleResult:
        """Send on what ``reply`` makes of the loads of each bucket."""
        received = self.layout

        def reply_to_buckets(batches: Batches) -> Iterator[OutgoingBatch]:
            for bucket in _iter_buckets(batches, received):
                yield from reply(bucket)

        return shuffle_to_buckets(self.parcels, reply_to_buckets, layout, self.spread)

    def by_document(self) -> DataFrame:
        """One row per document for entries from ``to_documents``.

        Their last column becomes a sorted list without repeats; the others name the document.
        """
        layout = self.layout
        *naming, listed = layout

        def list_by_document(batches: Batches) -> Iterator[pa.RecordBatch]:
            for bucket in _iter_buckets(batches, layout):
                held = []
                for load in bucket:
                    held = [
                        _deduplicate_entries(pa.concat_batches([*held, load.entries]))
                    ]
                documents = held[0].drop_columns([listed.name])
                edges = run_offsets(*columns(documents, *documents.column_names))
                lists = to_list_array(held[0][listed.name], edges)
                yield documents.take(edges[:-1]).append_column(listed.name, lists)

        schema = pa.schema([*naming, listed.with_type(pa.list_(listed.type))])
        return self.parcels.mapInArrow(list_by_document, from_arrow_schema(schema))


def plan_buckets(texts: DataFrame) -> BucketSpec:
    """Enough buckets that one fits a task's memory at any size, and as many for every task."""
    size = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    tasks = get_shuffle_partitions(texts)
    return BucketSpec(tasks, required_partitions(size, tasks * TEXT_BYTES_PER_BUCKET))


def shuffle_to_buckets(
    rows: DataFrame,
    produce: Callable[[Batches], Iterable[OutgoingBatch]],
    layout: pa.Schema,
    spread: BucketSpec,
) -> ShuffleResult:
    """Bring the entries that ``produce`` makes of each partition of ``rows`` to their buckets."""
    tasks = spread.tasks
    buckets = spread.tasks * spread.buckets_per_task
    two_steps = buckets > max(MOST_BUCKETS_IN_ONE_STEP, tasks)
    places = (
        {"bucket": buckets // tasks, "task": tasks}
        if two_steps
        else {"bucket": buckets}
    )
    route = [
        (name, pa.from_numpy_dtype(np.min_scalar_type(n))) for name, n in places.items()
    ]
    routed = pa.schema([*layout, *route])
    in_transit = pa.schema([*layout, *route[:-1]])

    def addressed(outgoing: OutgoingBatch) -> ShuffleBatch:
        bucket = (outgoing.hashes >> 32).astype(np.uint32) % buckets
        digits = np.divmod(bucket, tasks) if two_steps else [bucket]
        contents = [*outgoing.entries.select(layout.names).columns, *digits]
        return ShuffleBatch(
            outgoing.role, pa.record_batch(contents, names=routed.names).cast(routed)
        )

    def pack(batches: Batches) -> Iterator[pa.RecordBatch]:
        return map(_pack_entries, _coalesce_batches(map(addressed, produce(batches))))

    def repack(batches: Batches) -> Iterator[pa.RecordBatch]:
        return map(
            _pack_entries,
            _coalesce_batches(load for _, load in _unpack_entries(batches, in_transit)),
        )

    parcels = rows.mapInArrow(pack, _packed_schema(in_transit))
    parcels = parcels.repartitionById(tasks, col("address") % tasks)
    if two_steps:
        parcels = parcels.mapInArrow(repack, _packed_schema(layout))
    return ShuffleResult(
        parcels.sortWithinPartitions("address", "role"), layout, spread
    )


def route_by_document(entries: pa.RecordBatch, role: int = 0) -> OutgoingBatch:
    """Entries that are addressed by the ``key`` of their document, not by their content."""
    return OutgoingBatch(role, entries, splitmix64(entries["key"].to_numpy()))


def _packed_schema(layout: pa.Schema) -> str:
    return ", ".join(
        ["address int, role int", *(f"{name} binary" for name in layout.names)]
    )


def _coalesce_batches(loads: Iterable[ShuffleBatch]) -> Iterator[ShuffleBatch]:
    """Merge small loads of one role into loads of about ``LOAD_BYTES``."""
    waiting, size = defaultdict(list), Counter()
    for role, entries in loads:
        if entries.num_rows:
            waiting[role].append(entries)
            size[role] += entries.nbytes
        if size[role] >= LOAD_BYTES:
            del size[role]
            yield ShuffleBatch(role, pa.concat_batches(waiting.pop(role)))
    yield from (
        ShuffleBatch(role, pa.concat_batches(rest)) for role, rest in waiting.items()
    )


def _pack_entries(load: ShuffleBatch) -> pa.RecordBatch:
    """One parcel for each value of the entries' last column, which becomes its address."""
    names = load.entries.column_names
    *contents, address = columns(load.entries, *names)
    order = np.argsort(address, kind="stable")
    edges = run_offsets(address[order])
    parcels = {
        "address": address[order[edges[:-1]]].astype(np.int32),
        "role": np.full(len(edges) - 1, load.role, np.int32),
    }
    for name, values in zip(names, contents):
        parcels[name] = to_binary_array(values[order], edges * values.itemsize).cast(
            pa.binary()
        )
    return pa.record_batch(parcels)


def _unpack_entries(
    batches: Batches, layout: pa.Schema
) -> Iterator[tuple[int, ShuffleBatch]]:
    """The address and the entries of each batch's parcels, in order of address and role.

    The entries are copies, so that a few which wait for a full load keep no whole batch alive.
    """
    entry_bytes = sum(field.type.byte_width for field in layout)
    for batch in batches:
        order = np.lexsort(columns(batch, "role", "address"))
        address, role = (values[order] for values in columns(batch, "address", "role"))
        counts = (
            np.diff(flatten_binary_array(batch[layout[0].name])[1])
            // layout[0].type.byte_width
        )
        load = np.cumsum(counts[order]) * entry_bytes // LOAD_BYTES
        for start, stop in pairwise(run_offsets(address, role, load)):
            parcels = batch.take(order[start:stop])
            entries = {
                field.name: flatten_binary_array(parcels[field.name])[0].view(
                    field.type.to_pandas_dtype()
                )
                for field in layout
            }
            yield address[start], ShuffleBatch(role[start], pa.record_batch(entries))


def _iter_buckets(
    batches: Batches, layout: pa.Schema
) -> Iterator[Iterator[ShuffleBatch]]:
    """For each bucket of a task, its loads, role by role."""
    for _, bucket in groupby(_unpack_entries(batches, layout), key=itemgetter(0)):
        roles = groupby(map(itemgetter(1), bucket), key=attrgetter("role"))
        yield (load for _, loads in roles for load in _coalesce_batches(loads))


def _deduplicate_entries(entries: pa.RecordBatch) -> pa.RecordBatch:
    values = columns(entries, *entries.column_names)
    order = np.lexsort(values[::-1])
    return entries.take(order[run_offsets(*(column[order] for column in values))[:-1]])
