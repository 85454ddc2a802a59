"""Log schema definitions, with validation and type casting for source data."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from habitmill.functions.expressions import quoted
from habitmill.functions.vocabulary import SUBSCRIPTION_DATES, USER


class SourceSchemaError(ValueError):
    """Raised when a required log column is missing or has an unsupported type."""


@dataclass(frozen=True)
class ColumnKind:
    """A column's target data type and the source types that can be cast to it."""

    data_type: DataType
    accepts: tuple[type[DataType], ...]


_TIMESTAMP_TYPES = (TimestampType, TimestampNTZType)

TEXT = ColumnKind(StringType(), (StringType,))
ID = ColumnKind(StringType(), (StringType, IntegralType))
DAY = ColumnKind(DateType(), (DateType, StringType, *_TIMESTAMP_TYPES))
TIMESTAMP_NTZ = ColumnKind(TimestampNTZType(), (StringType, *_TIMESTAMP_TYPES))
INTEGER = ColumnKind(LongType(), (IntegralType,))
NUMBER = ColumnKind(DoubleType(), (NumericType,))


@dataclass(frozen=True)
class LogSchema:
    """A log's source columns, including which ones hold the user ID and the event date."""

    name: str
    columns: Mapping[str, ColumnKind]
    user_column: str = USER
    day_column: str = "dt"

    @property
    def struct(self) -> StructType:
        fields = [
            StructField(name, kind.data_type) for name, kind in self.columns.items()
        ]
        return StructType(fields)


PLAYBACK = LogSchema(
    "playback",
    {
        USER: ID,
        "dt": DAY,
        "content_start_time": TIMESTAMP_NTZ,
        "content_type": TEXT,
        "content_id": ID,
        "playlist_id": ID,
        "device_id": ID,
        "playback_ms": INTEGER,
        "duration_ms": INTEGER,
        "content_percentage_consumed": NUMBER,
    },
)
SUBSCRIPTIONS = LogSchema(
    "subscriptions", {USER: ID, "dt": DAY, **dict.fromkeys(SUBSCRIPTION_DATES, DAY)}
)
APP_EVENTS = LogSchema(
    "app_events",
    {USER: ID, "client_dt": DAY, "dt": DAY, "event_type": TEXT},
    day_column="client_dt",
)
MESSAGE_EVENTS = LogSchema(
    "message_events",
    {"external_user_id": ID, "dt": DAY, "event_name": TEXT},
    user_column="external_user_id",
)

LOG_SCHEMAS = {
    log.name: log for log in (PLAYBACK, SUBSCRIPTIONS, APP_EVENTS, MESSAGE_EVENTS)
}


def conform_to_schema(df: DataFrame, log_schema: LogSchema) -> DataFrame:
    """Validate and cast ``df`` to ``log_schema``, renaming the user column to ``user_id``.

    Whitespace and case in values are preserved, unparseable dates become null, and extra
    columns pass through. The operation is idempotent.

    Raises:
        SourceSchemaError: listing every column that is missing or has an unsupported type.
    """
    source_types = {column.name.lower(): column.dataType for column in df.schema}
    select_exprs = {name: quoted(name) for name in source_types}
    errors = []
    for name, kind in log_schema.columns.items():
        target = USER if name == log_schema.user_column else name
        source = name if name in source_types else target
        source_type = source_types.get(source)
        if source_type is None:
            errors.append(f"column {name} is missing")
        elif not isinstance(source_type, (*kind.accepts, NullType)):
            errors.append(
                f"column {name} has the unusable type {source_type.simpleString()}"
            )
        elif source_type != kind.data_type:
            select_exprs[source] = (
                f"try_cast({source} AS {kind.data_type.simpleString()}) AS {target}"
            )
        elif source != target:
            select_exprs[source] = f"{source} AS {target}"
        if source != target:
            select_exprs.pop(target, None)
    if errors:
        raise SourceSchemaError(f"{log_schema.name}: " + "; ".join(errors))
    return df.selectExpr(*select_exprs.values())
