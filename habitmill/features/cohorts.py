"""Cohort features computed relative to an anchor date in each user's subscription.

*First N* covers the signup day and the H days after it, truncated when access ends. *Last N* covers
the last paid day and the H days before it. Days are labelled ``day0`` to ``day<H>`` by their
offset from the anchor, and weeks ``week1`` for offsets 0 to 6, ``week2`` for 7 to 13, and so
on. Periods and users without activity have no rows.

Subscriptions are not deduplicated, so duplicate rows multiply sums and non-distinct counts. Rows
that differ in a date are separate *variants*: each has its own long-format rows, and wide tables
sum over them. ``habitmill.quality.subscriptions`` reports both cases.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    least,
    map_keys,
    when,
)

from habitmill.functions import measures as M
from habitmill.functions.columns import access_end, has_user
from habitmill.functions.dates import (
    DAYS_PER_WEEK,
    DateRange,
    Dates,
    as_dates,
    require_at_least,
)
from habitmill.functions.expressions import is_in, quoted
from habitmill.functions.measures import Measures
from habitmill.functions.vocabulary import PAID_END, SIGNUP, SUBSCRIPTION_DATES, USER
from habitmill.operators import totals
from habitmill.operators.intervals import (
    FIRST_DAY,
    LAST_DAY,
    is_valid_span,
    join_spans,
    with_span,
)
from habitmill.operators.ledger import is_first_in_range, build_day_ledger
from habitmill.operators.reshape import Layout, melt, pack_cells, unpack_cells
from habitmill.operators.skew import (
    repartition_by_date,
    spread,
    estimate_tasks,
    estimate_join_tasks,
)
from habitmill.runtime import materialise

# Spark does not split skewed partitions in an explicitly repartitioned join, so use shorter date
# blocks to distribute a hot user key across tasks.
_BLOCKS_PER_SPAN = 4


@dataclass(frozen=True)
class Granularity:
    """A time grain: the period length and the label number of the period containing the anchor."""

    unit: str
    days: int
    first_number: int

    def label(self, offset_sql: str) -> Column:
        """Return the period label for a day offset given as a SQL expression."""
        period_number = f"floor({offset_sql} / {self.days}) + {self.first_number}"
        return expr(f"concat('{self.unit}', {period_number})")

    def labels(self, max_offset: int) -> list[str]:
        """Return the period labels for day offsets 0 to ``max_offset``."""
        return [
            f"{self.unit}{self.first_number + n}"
            for n in range(max_offset // self.days + 1)
        ]


DAY = Granularity("day", 1, first_number=0)
WEEK = Granularity("week", DAYS_PER_WEEK, first_number=1)


@dataclass(frozen=True)
class Activity:
    """An activity log and the measures to compute per ``DAY`` and per ``WEEK``.

    The ``day`` column determines whether a row falls within a subscription's span. It also
    determines the row's period, unless ``label_day`` specifies a different column.
    """

    rows: DataFrame
    day: str
    measures: Mapping[Granularity, Measures]
    label_day: str | None = None

    @property
    def all_measures(self) -> Measures:
        """The measures of both grains, deduplicated by name."""
        return list(
            {
                m.name: m for measures in self.measures.values() for m in measures
            }.values()
        )

    def layout(self, labels: Mapping[Granularity, list[str]]) -> Layout:
        """Map each period label to its measure names in the wide table."""
        return {
            label: M.names(self.measures[grain])
            for grain in labels
            for label in labels[grain]
        }


def plays(playback: DataFrame) -> Activity:
    """Return the playback spec with the standard engagement measures."""
    measures = {
        DAY: M.engagement_measures("daily"),
        WEEK: M.distinct_count_measures("weekly"),
    }
    return Activity(playback, "dt", measures)


def events(app_events: DataFrame, by_arrival: bool = False) -> Activity:
    """Return the app event spec with the standard event measures, filtering on device date.

    With ``by_arrival``, events are labelled by arrival date. Events that arrive after the horizon
    are then excluded so that a backfill matches the daily run, and device clocks that run ahead
    can produce labels such as ``day-1`` and ``week0``.
    """
    measures = {DAY: M.event_measures(), WEEK: M.screen_measures()}
    return Activity(app_events, "client_dt", measures, "dt" if by_arrival else None)


def messages(message_events: DataFrame) -> Activity:
    """Return the email and push notification spec with the standard message measures."""
    return Activity(
        message_events, "dt", dict.fromkeys((DAY, WEEK), M.message_measures())
    )


@dataclass(frozen=True)
class Cohort:
    """Subscriptions aligned on an anchor date. Create with ``first_n`` or ``last_n``.

    Attributes:
        members: The subscription rows, each with the date span it covers.
        anchor: The date column that offsets are measured from.
        direction: 1 if offsets increase forwards in time, -1 if backwards.
        label_suffix: The suffix of the label column names, as in ``days_from_signup``.
        horizon_days: The maximum day offset, H.
        anchor_dates: The range of anchor dates, if known, used to prune log scans.
    """

    members: DataFrame
    anchor: str
    direction: int
    label_suffix: str
    horizon_days: int
    anchor_dates: DateRange | None

    def __post_init__(self) -> None:
        require_at_least(0, horizon_days=self.horizon_days)

    @classmethod
    def first_n(
        cls,
        subscriptions: DataFrame,
        horizon_days: int,
        signup_dates: Dates | None = None,
    ) -> Cohort:
        """Build a cohort of subscriptions starting on ``signup_dates`` (default: all)."""
        rows = subscriptions.select(USER, col("dt").alias(SIGNUP), *SUBSCRIPTION_DATES)
        rows, anchor_range = _filter_by_anchor_dates(
            rows.filter(access_end().isNotNull()), SIGNUP, signup_dates
        )
        last_day = least(date_add(SIGNUP, horizon_days), access_end())
        members = with_span(rows, col(SIGNUP), last_day).filter(is_valid_span())
        return cls(members, SIGNUP, 1, "from_signup", horizon_days, anchor_range)

    @classmethod
    def last_n(
        cls, subscriptions: DataFrame, horizon_days: int, end_dates: Dates | None = None
    ) -> Cohort:
        """Build a cohort of paid periods ending on ``end_dates`` (default: all), renewed or not."""
        rows = subscriptions.select(USER, *SUBSCRIPTION_DATES)
        rows, anchor_range = _filter_by_anchor_dates(rows, PAID_END, end_dates)
        members = with_span(rows, date_sub(PAID_END, horizon_days), col(PAID_END))
        return cls(members, PAID_END, -1, "until_cancel", horizon_days, anchor_range)

    def daily(self, activity: Activity) -> DataFrame:
        """Return one row per subscription variant and day with activity."""
        return self._per_variant(activity, DAY)

    def weekly(self, activity: Activity) -> DataFrame:
        """Return one row per subscription variant and week with activity."""
        return self._per_variant(activity, WEEK)

    def table(
        self, activity: Activity, observed_periods: bool = False, staged: bool = False
    ) -> DataFrame:
        """Return one row per user and anchor date, with zero-filled ``<period>_<measure>`` columns.

        Weeks end at day H-1, so H=28 gives four full weeks. Columns cover every period starting
        from ``day0`` and ``week1``.

        Args:
            observed_periods: Derive the columns from the labels present in the data instead.
                Implies ``staged``.
            staged: Eagerly materialise the rows in the shared directory, in sparse form and
                clustered by anchor date. Only a projection remains, so a write produces few files
                per date without shuffling rows that are mostly zeros.
        """
        keys = [USER, self.anchor]
        packed = pack_cells(
            self._per_anchor(activity), keys, "period", M.names(activity.all_measures)
        )
        if staged or observed_periods:
            packed = materialise(packed, "cells")
            if self._has_many_dates:
                packed = materialise(
                    repartition_by_date(packed, self.anchor), "cells_by_date"
                )
        labels = _collect_period_labels(packed) if observed_periods else self._labels
        return unpack_cells(packed, keys, activity.layout(labels), fill_zero=True)

    def feature_names(self, activity: Activity) -> list[str]:
        """Return the non-key column names of ``table``."""
        layout = activity.layout(self._labels)
        return [f"{label}_{name}" for label, names in layout.items() for name in names]

    def nonzero_cells(self, activity: Activity) -> DataFrame:
        """Return the non-zero cells of ``table`` as ``feature``/``value`` rows, without pivoting."""
        cells = melt(self._per_anchor(activity), [USER, self.anchor, "period"]).filter(
            "value != 0"
        )
        features = cells.withColumn(
            "feature", concat_ws("_", "period", "feature")
        ).drop("period")
        return features.filter(is_in("feature", self.feature_names(activity)))

    @property
    def _has_many_dates(self) -> bool:
        return self.anchor_dates is None or len(self.anchor_dates) > 1

    @property
    def _reach(self) -> dict[Granularity, int]:
        """The maximum day offset for each grain in a wide table."""
        require_at_least(1, horizon_days=self.horizon_days)
        return {DAY: self.horizon_days, WEEK: self.horizon_days - 1}

    @property
    def _labels(self) -> dict[Granularity, list[str]]:
        return {
            grain: grain.labels(max_offset) for grain, max_offset in self._reach.items()
        }

    def _join_tasks(self, activity: Activity) -> int | None:
        return (
            estimate_join_tasks(activity.rows, self.members)
            if self._has_many_dates
            else None
        )

    def _per_variant(self, activity: Activity, grain: Granularity) -> DataFrame:
        measures = activity.measures[grain]
        max_offsets = {grain: self.horizon_days}
        num_tasks = self._join_tasks(activity)
        if grain.days == 1 and not activity.label_day:
            # Joined rows are already at the output grain, so join daily totals to variants directly.
            joined = self._period_totals(
                activity, measures, max_offsets, self._variants(), num_tasks
            )
        else:
            period_totals = self._period_totals(
                activity, measures, max_offsets, self._spans(), num_tasks
            )
            joined = self._join_variants(period_totals, num_tasks)
        keys = [
            name for name in self.members.columns if name not in (FIRST_DAY, LAST_DAY)
        ]
        keys.append(f"period AS {grain.unit}s_{self.label_suffix}")
        return totals.finalise_measures(
            totals.scale_totals(joined, "copies", measures), keys, measures
        )

    def _join_variants(
        self, period_totals: DataFrame, num_tasks: int | None
    ) -> DataFrame:
        """Join each span's period totals to its variants, taking ``copies`` from the variant."""
        period_totals = period_totals.drop("variants", "copies")
        variants = self._variants()
        if num_tasks:
            period_totals = spread(period_totals, num_tasks, *self._span_keys)
            variants = spread(variants, num_tasks, *self._span_keys).hint("merge")
        return period_totals.join(variants, self._span_keys)

    def _per_anchor(self, activity: Activity) -> DataFrame:
        """Sum measures across variants for each user, anchor date and period."""
        measures = activity.all_measures
        agg_exprs = (
            expr(
                f"sum(({m.formula}) * {1 if m.additive else 'variants'}) AS {quoted(m.name)}"
            )
            for m in measures
        )
        num_tasks = self._join_tasks(activity)
        period_totals = self._period_totals(
            activity, measures, self._reach, self._spans(), num_tasks
        )
        return (
            totals.scale_totals(period_totals, "copies", measures)
            .groupBy(USER, self.anchor, "period")
            .agg(*agg_exprs)
        )

    def _period_totals(
        self,
        activity: Activity,
        measures: Measures,
        max_offsets: Mapping[Granularity, int],
        spans: DataFrame,
        num_join_tasks: int | None,
    ) -> DataFrame:
        """Compute totals per row of ``spans`` and ``period``, up to each grain's maximum offset.

        Log rows are filtered by the spans once and pre-aggregated before the join, which avoids
        fanning out raw log rows for an account with thousands of subscription rows.
        """
        rows = self._rows_in_any_span(activity, num_join_tasks)
        num_tasks = estimate_tasks(rows) if self._has_many_dates else None
        keys = [*spans.columns, "period"]
        max_period_days = max(grain.days for grain in max_offsets)
        periods = [
            self._period(activity, grain, max_offset)
            for grain, max_offset in max_offsets.items()
        ]

        def assign_periods(aggregated: DataFrame) -> DataFrame:
            span_days = self.horizon_days + 1
            joined = join_spans(
                aggregated, spans, activity.day, span_days, tasks=num_join_tasks
            )
            return joined.withColumn("period", explode(array(*periods))).dropna(
                subset="period"
            )

        if activity.label_day:
            # The day ledger supports only one date per row. With two, retain the individual values
            # until their period is assigned.
            daily_keys = [USER, activity.day, activity.label_day]
            rows = spread(rows, num_join_tasks, *daily_keys) if num_join_tasks else rows
            partials = totals.compact_contributions(
                totals.project_contributions(rows, daily_keys, measures),
                daily_keys,
                measures,
            )
            return totals.total(
                spread(assign_periods(partials), num_tasks, USER, self.anchor),
                keys,
                measures,
            )
        daily_totals = assign_periods(
            build_day_ledger(rows, activity.day, measures, max_period_days, num_tasks)
        )
        if max_period_days == 1:
            return daily_totals
        # This aggregation shares one shuffle with the wide-table ones. The horizon bounds group size.
        return totals.merge_partial_totals(
            spread(daily_totals, num_tasks, USER, self.anchor), keys, measures
        )

    def _period(
        self, activity: Activity, grain: Granularity, max_offset: int
    ) -> Column:
        """Return a joined row's period label at this grain, or null if the row is excluded."""
        offset = self._distance(activity.day)
        in_range = expr(f"{offset} <= {max_offset}")
        if activity.label_day:
            offset = self._distance(activity.label_day)
            return when(
                in_range & expr(f"{offset} <= {max_offset}"), grain.label(offset)
            )
        days_into_period = f"{offset} % {grain.days}"
        if self.direction < 0:
            # When counting backwards, a period starts at its largest offset, capped at the horizon.
            days_into_full_period = f"{grain.days - 1} - {days_into_period}"
            days_into_period = (
                f"least({days_into_full_period}, {max_offset} - {offset})"
            )
        return when(
            in_range & is_first_in_range(expr(days_into_period)), grain.label(offset)
        )

    def _distance(self, date_column: str) -> str:
        return f"({self.direction} * datediff({date_column}, {self.anchor}))"

    def _rows_in_any_span(self, activity: Activity, num_tasks: int | None) -> DataFrame:
        rows = activity.rows
        if self.anchor_dates is not None:
            signed_horizon = self.direction * self.horizon_days
            scan_range = self.anchor_dates.padded(
                before=max(-signed_horizon, 0), after=max(signed_horizon, 0)
            )
            rows = rows.filter(scan_range.covers(activity.day))
        spans = self.members.select(USER, FIRST_DAY, LAST_DAY).distinct()
        block_days = self.horizon_days // (_BLOCKS_PER_SPAN if num_tasks else 1) + 1
        return join_spans(rows, spans, activity.day, block_days, "left_semi", num_tasks)

    @property
    def _span_keys(self) -> list[str]:
        return [USER, self.anchor, FIRST_DAY, LAST_DAY]

    def _variants(self) -> DataFrame:
        """Return the distinct subscription rows, with their occurrence counts in ``copies``."""
        return self.members.groupBy(*self.members.columns).agg(
            count("*").alias("copies")
        )

    def _spans(self) -> DataFrame:
        """Return the distinct spans. Their count per user is bounded by the possible dates."""
        return (
            self._variants()
            .groupBy(*self._span_keys)
            .agg(count("*").alias("variants"), F.sum("copies").alias("copies"))
        )


def _filter_by_anchor_dates(
    rows: DataFrame, anchor: str, dates: Dates | None
) -> tuple[DataFrame, DateRange | None]:
    """Return the rows whose ``anchor`` is in ``dates``, and the range of those dates."""
    rows = rows.filter(has_user() & col(anchor).isNotNull())
    if dates is None:
        return rows, None
    dates = as_dates(dates)
    return rows.filter(is_in(anchor, dates)), (
        DateRange(dates[0], dates[-1]) if dates else None
    )


def _collect_period_labels(packed: DataFrame) -> dict[Granularity, list[str]]:
    """Collect the distinct period labels in numeric order. The date range bounds the result size."""
    label_rows = packed.select(explode(map_keys("cells"))).distinct().collect()
    sorted_labels = sorted(
        (label for (label,) in label_rows), key=lambda s: int(s.lstrip(ascii_lowercase))
    )
    return {
        grain: [s for s in sorted_labels if s.startswith(grain.unit)]
        for grain in (DAY, WEEK)
    }
