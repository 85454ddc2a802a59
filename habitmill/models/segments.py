"""K-means user segmentation by share of listening time per content type."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, expr, lit

from habitmill.functions.columns import has_user
from habitmill.functions.dates import DateLike, DateRange, require_at_least
from habitmill.functions.expressions import literal, is_in
from habitmill.functions.measures import content_type_label
from habitmill.functions.vocabulary import CONTENT_TYPES, USER
from habitmill.operators.reshape import create_literal_df

SHARES = {
    f"{content_type_label(content_type)}_share": content_type
    for content_type in CONTENT_TYPES
}


def listening_shares(
    playback: DataFrame, snapshot_date: DateLike, lookback_days: int = 364
) -> DataFrame:
    """Compute each content type's share of a user's total playback time across ``CONTENT_TYPES``."""
    plays = playback.filter(
        has_user() & DateRange.before(snapshot_date, lookback_days).covers("dt")
    ).filter(f"playback_ms > 0 AND {is_in('content_type', CONTENT_TYPES)}")
    share_exprs = (
        f"sum(if(content_type = {literal(content_type)}, playback_ms, 0)) / sum(playback_ms) AS {name}"
        for name, content_type in SHARES.items()
    )
    return plays.groupBy(USER).agg(*map(expr, share_exprs))


def fit_centroids(shares: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Fit k-means and return one row per ``segment`` with its centroid's shares.

    Returns fewer centroids if there are fewer distinct share vectors than ``num_segments``, and
    none for empty input. Centroids are numbered in the sort order of their shares.
    """
    require_at_least(2, segments=num_segments)
    # MLlib's k-means requires k >= 2 and at least k distinct points.
    distinct_shares = shares.select(*SHARES).distinct().limit(num_segments)
    if (k := distinct_shares.count()) < 2:
        return distinct_shares.select(lit(0).alias("segment"), *SHARES)
    vectors = VectorAssembler(inputCols=list(SHARES), outputCol="features").transform(
        shares
    )
    # One init step per segment finds enough distinct initial centroids even with many duplicates.
    kmeans = KMeans(k=k, initSteps=num_segments, seed=seed, tol=1e-3)
    centroids = sorted(
        c.tolist() for c in kmeans.fit(vectors.select("features")).clusterCenters()
    )
    rows = [
        {"segment": i, **dict(zip(SHARES, centroid))}
        for i, centroid in enumerate(centroids)
    ]
    return create_literal_df(shares.sparkSession, rows)


def assign_segments(shares: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add each user's nearest ``segment`` and the ``squared_distance`` to its centroid."""
    candidates = []
    for centroid in centroids.collect():
        distance_sql = " + ".join(
            f"pow({name} - {literal(centroid[name])}, 2)" for name in SHARES
        )
        candidates.append(
            f"struct({distance_sql} AS squared_distance, {centroid.segment} AS segment)"
        )
    candidate_array = expr(f"array({', '.join(candidates)})")
    nearest = array_min(
        candidate_array.cast("array<struct<squared_distance: double, segment: int>>")
    )
    return shares.withColumn("nearest", nearest).select(
        *shares.columns, "nearest.segment", "nearest.squared_distance"
    )
