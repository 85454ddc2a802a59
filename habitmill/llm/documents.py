"""Document identity and ordering when ids may be null or duplicated.

Operators that compare documents identify each by two values. ``rank`` is the id and defines the
sort order, with nulls last. ``key`` is a hash of the id and text, which distinguishes different
texts with the same id and is uniformly distributed even when ids are skewed. Rows with the same id
and text are treated as one document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, xxhash64

MAX_RANK = 2**63 - 1


@dataclass(frozen=True)
class Documents:
    """A DataFrame with an integer id column, a text column and any additional columns."""

    rows: DataFrame
    id_col: str
    text_col: str

    @property
    def rank(self) -> Column:
        return coalesce(col(self.id_col).cast("long"), lit(MAX_RANK))

    @property
    def key(self) -> Column:
        return xxhash64(self.rank, self.text_col)

    def texts(self) -> DataFrame:
        """Select only the ``rank``, ``key`` and ``text`` columns."""
        return self.rows.select(self.rank, self.key, self.text_col).toDF(
            "rank", "key", "text"
        )


def rank_to_id(rank_col: str) -> Column:
    """Convert a rank back to a document id, mapping ``MAX_RANK`` to null."""
    return nullif(col(rank_col), lit(MAX_RANK))
