"""A content-addressed archive of WARC records, stored as two Parquet tables.

``payloads`` stores deduplicated payloads keyed by SHA-256 digest, the *address*. ``heads`` stores
the raw header of every record with its payload address. Joining them reconstructs the records.

Addresses are verified twice. Before headers are written, payloads are compared byte for byte to
detect hash collisions. On read, each payload is rehashed and checked against its address.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    sha2,
    struct,
    when,
)

from habitmill.llm.staging import releasing_shuffles, materialize
from habitmill.llm.warc import get_header_field, serialize_record


class ArchiveError(RuntimeError):
    """Raised when an address does not uniquely identify a payload."""


@dataclass(frozen=True)
class ContentArchive:
    spark: SparkSession
    path: str

    @classmethod
    def create(cls, records: DataFrame, path: str) -> ContentArchive:
        """Write records with ``head`` and ``payload`` columns to a new directory.

        Duplicate records are kept and share a payload. Revisit records have no payload of their
        own, so they are stored entirely in ``head``. Null headers and payloads are treated as
        empty, other columns are ignored, and empty input creates an empty archive. Headers are
        written last, so a partially written archive cannot be read.
        """
        archive = cls(records.sparkSession, path)
        head, payload = (coalesce(name, lit(b"")) for name in ("head", "payload"))
        is_revisit = get_header_field(head, "WARC-Type").eqNullSafe("revisit")
        heads = records.select(
            when(is_revisit, concat(head, payload)).otherwise(head).alias("head"),
            when(~is_revisit, sha2(payload, 256)).alias("address"),
        )
        payloads = records.select(sha2(payload, 256), payload).toDF(
            "address", "payload"
        )
        archive._write(payloads.distinct(), "payloads")
        if (
            not archive.payloads()
            .groupBy("address")
            .count()
            .filter("count > 1")
            .isEmpty()
        ):
            raise ArchiveError(
                f"{path}: different payloads have the same SHA-256 digest"
            )
        archive._write(heads, "heads")
        return archive

    def payloads(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/payloads")

    def heads(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/heads")

    def records(self) -> DataFrame:
        """Return all stored records. A missing or corrupted payload fails the job.

        ``head``, ``payload`` and ``record`` (the full serialized record) hold the original bytes.
        ``full_payload`` is the record's payload or, for a revisit, that of the referenced record,
        whose header is in ``referred_head``. Both are null if that record is not in the archive.
        """
        heads = self.heads()
        has_payload = col("address").isNotNull()
        revisits = heads.filter(~has_payload).withColumn(
            "target", get_header_field("head", "WARC-Refers-To")
        )
        targets = (
            heads.filter(has_payload)
            .withColumn("target", get_header_field("head", "WARC-Record-ID"))
            .join(revisits.select("target").distinct(), "target", "left_semi")
            .groupBy("target")
            .agg(F.max(struct("head", "address")).alias("referred"))
        )
        revisits = revisits.join(materialize(targets, "revisited"), "target", "left")
        resolved = heads.filter(has_payload).unionByName(
            revisits, allowMissingColumns=True
        )

        # Adaptive query execution handles join skew caused by very common payloads.
        join_key = coalesce("address", "referred.address")
        payloads = (
            self.payloads()
            .select("address", "payload")
            .toDF("stored_address", "stored")
        )
        integrity_error = raise_error(
            concat(lit("missing or altered payload "), join_key)
        )
        digest_matches = sha2("stored", 256).eqNullSafe(join_key)
        return (
            resolved.join(payloads, join_key == col("stored_address"), "left")
            .withColumn(
                "full_payload",
                when(digest_matches, col("stored")).otherwise(integrity_error),
            )
            .withColumn(
                "payload", when(has_payload, col("full_payload")).otherwise(lit(b""))
            )
            .select(
                *(
                    "head",
                    "payload",
                    serialize_record().alias("record"),
                    "full_payload",
                ),
                col("referred.head").alias("referred_head"),
            )
        )

    def _write(self, df: DataFrame, table: str) -> None:
        with releasing_shuffles(self.spark):
            df.write.parquet(f"{self.path}/{table}", compression="zstd")
