"""Tests that the bucket shuffle delivers entries exactly once, in order and in large batches."""

import numpy as np
import pyarrow as pa
import pytest

from habitmill.llm import parcels
from habitmill.llm.arrays import splitmix64
from habitmill.llm.parcels import (
    OutgoingBatch,
    BucketSpec,
    shuffle_to_buckets,
    route_by_document,
)

ENTRY_SCHEMA = pa.schema({"key": pa.int64(), "number": pa.int32()})
KEYS, ROLES, SENDERS = 997, 3, 4


def numbers(spark, num_rows, bucket_spec):
    def produce_batches(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            for role in reversed(range(ROLES)):
                values = ids[ids % ROLES == role]
                entries = pa.record_batch({"key": values % KEYS, "number": values})
                yield OutgoingBatch(role, entries, splitmix64(values))

    return shuffle_to_buckets(
        spark.range(num_rows, numPartitions=SENDERS),
        produce_batches,
        ENTRY_SCHEMA,
        bucket_spec,
    )


@pytest.mark.parametrize(
    "spread", [BucketSpec(1, 1), BucketSpec(3, 99), BucketSpec(7, 600)], ids=str
)
def test_delivers_entries_exactly_once_in_role_order(spark, monkeypatch, spread):
    monkeypatch.setattr(parcels, "LOAD_BYTES", 2000)

    def validate_and_route(bucket):
        batches = list(bucket)
        entries = pa.concat_batches([batch.entries for batch in batches])
        if any(np.diff([batch.role for batch in batches]) < 0):
            raise ValueError("roles are out of order")
        if len(entries["number"].unique()) < entries.num_rows:
            raise ValueError("an entry came twice")
        yield route_by_document(entries)

    actual = (
        numbers(spark, 10_000, spread)
        .answer(validate_and_route, ENTRY_SCHEMA)
        .by_document()
        .collect()
    )
    assert sorted(actual) == [
        (key, list(range(key, 10_000, KEYS))) for key in range(KEYS)
    ]


def test_shuffle_merges_input_batches_and_two_stage_shuffle_merges_map_outputs(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    bucket_spec = BucketSpec(4, 50)
    num_bucket_role_pairs = 4 * 50 * ROLES
    assert (
        numbers(session, 100_000, bucket_spec).parcels.count()
        == SENDERS * num_bucket_role_pairs
    )
    monkeypatch.setattr(parcels, "MOST_BUCKETS_IN_ONE_STEP", 1)
    assert (
        numbers(session, 100_000, bucket_spec).parcels.count() == num_bucket_role_pairs
    )


def test_empty_input_returns_no_rows(spark):
    assert numbers(spark, 0, BucketSpec(2, 2)).by_document().collect() == []
