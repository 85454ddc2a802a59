"""Per-user behavioural features for subscription content apps, built on Spark."""

from habitmill.functions.dates import DateRange
from habitmill.sinks.keyed import KeyedTable
from habitmill.sinks.tables import Store, Table, TableSchemaError
from habitmill.sources.logs import Logs
from habitmill.sources.schemas import SourceSchemaError

__all__ = [
    "DateRange",
    "KeyedTable",
    "Logs",
    "SourceSchemaError",
    "Store",
    "Table",
    "TableSchemaError",
]
