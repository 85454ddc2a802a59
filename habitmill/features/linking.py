"""Link accounts that share devices, such as converted guests, households and secondary accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from habitmill.functions.columns import has_user
from habitmill.functions.dates import DateLike, DateRange
from habitmill.functions.vocabulary import MEMBER_PREFIX, MS_PER_MINUTE, USER
from habitmill.operators.components import connected_components
from habitmill.operators.skew import with_group_totals
from habitmill.runtime import materialise


def build_device_edges(user_devices_df: DataFrame) -> DataFrame:
    """Build edges from each device's smallest user ID to its other users, rather than all pairs.

    ``user_devices_df`` must have one row per user and ``device_id``.
    """
    aggs = {"users": (F.sum, lit(1)), "first_user": (F.min, col(USER))}
    return (
        with_group_totals(
            user_devices_df.filter("device_id != ''"), "device_id", USER, aggs
        )
        .filter(f"users > 1 AND {USER} != first_user")
        .selectExpr("first_user AS a", f"{USER} AS b")
    )


def linked_account_features(
    playback: DataFrame,
    snapshot_date: DateLike,
    horizon_days: int = 28,
    id_prefix: str = MEMBER_PREFIX,
) -> DataFrame:
    """Compute features of each user's connected component in the shared-device graph.

    Each group is identified by its smallest user ID and reports its user count, member count and
    total playback minutes 1 to ``horizon_days`` days before the snapshot date. Empty IDs are
    treated as missing and ignored.
    """
    in_window = DateRange.before(snapshot_date, horizon_days).covers("dt")
    user_devices_df = materialise(
        playback.filter(f"{USER} != ''")
        .groupBy(USER, "device_id")
        .agg(F.sum(when(in_window, col("playback_ms"))).alias("recent_ms")),
        "device_uses",
    )
    users_df = user_devices_df.groupBy(USER).agg(F.sum("recent_ms").alias("recent_ms"))
    components_df = connected_components(
        build_device_edges(user_devices_df)
    ).withColumnRenamed("node", USER)
    user_groups_df = users_df.join(components_df, USER, "left").withColumn(
        "component", coalesce("component", USER)
    )
    aggs = {
        "group_id": (F.min, col(USER)),
        "group_users": (F.sum, lit(1)),
        "group_members": (F.sum, has_user(id_prefix).cast("int")),
        "group_ms": (F.sum, col("recent_ms")),
    }
    return with_group_totals(user_groups_df, "component", USER, aggs).selectExpr(
        USER,
        "group_id",
        "group_users",
        "group_members",
        f"coalesce(group_ms, 0) / {MS_PER_MINUTE} AS group_playback_minutes",
    )
