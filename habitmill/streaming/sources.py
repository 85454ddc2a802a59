"""Structured Streaming file sources for the logs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, raise_error, when
from pyspark.sql.types import StructField, StructType

from habitmill.functions.expressions import quoted
from habitmill.functions.vocabulary import USER
from habitmill.sources.schemas import LOG_SCHEMAS, LogSchema, conform_to_schema

# Spark uses a column's default value when a file lacks that column. These sentinel defaults never
# occur in the logs, so they distinguish a missing column from an all-null one.
_MISSING_COLUMN_SENTINELS = {
    "string": "'this file has no such column'",
    "date": "DATE '0003-02-11'",
    "timestamp": "TIMESTAMP '0003-02-11 05:07:13Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '0003-02-11 05:07:13'",
    "int": "-2147480003",
    "bigint": "-9223372036854770003L",
    "double": "-1.2345678e300D",
}


def read_log_stream(
    spark: SparkSession,
    log_name: str,
    folder: str,
    files_per_batch: int | None = None,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, conformed to the log's declared schema.

    Existing files are used to infer the source types, such as dates stored as strings, and are
    validated like any other log. If a later file lacks a column that the job reads, its batch
    fails with an error naming the column, so that its offsets are not committed.

    Args:
        renames: Maps source column names to schema column names.

    Raises:
        SourceSchemaError: listing every column that is missing or has an unsupported type.
    """
    log_schema = LOG_SCHEMAS[log_name]
    renames = dict(renames or {})
    fields = _infer_source_fields(spark, log_schema, folder, renames)
    reader = spark.readStream.schema(
        StructType([_with_sentinel_default(field) for field in fields])
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    df = reader.parquet(folder).select(
        *(_require_column(field, log_name) for field in fields)
    )
    return conform_to_schema(df.withColumnsRenamed(renames), log_schema)


def _infer_source_fields(
    spark: SparkSession, log_schema: LogSchema, folder: str, renames: dict[str, str]
) -> list[StructField]:
    """Infer the log's source fields from existing files, falling back to the declared types."""
    try:
        source_df = spark.read.parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        source_names = {target: source for source, target in renames.items()}
        return [
            StructField(source_names.get(f.name, f.name), f.dataType)
            for f in log_schema.struct
        ]
    renamed_df = source_df.withColumnsRenamed(renames)
    conform_to_schema(renamed_df, log_schema)
    required_columns = {*log_schema.columns, USER}
    return [
        field
        for field, name in zip(source_df.schema, renamed_df.columns)
        if name.lower() in required_columns
    ]


def _with_sentinel_default(field: StructField) -> StructField:
    sentinel = _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString())
    return StructField(
        field.name, field.dataType, metadata=sentinel and {"EXISTS_DEFAULT": sentinel}
    )


def _require_column(field: StructField, log_name: str) -> Column:
    value = col(quoted(field.name))
    sentinel = _MISSING_COLUMN_SENTINELS.get(field.dataType.simpleString(), "NULL")
    missing_error = raise_error(
        f"{log_name}: column {field.name} is missing from a file"
    )
    return (
        when(value == expr(sentinel), missing_error).otherwise(value).alias(field.name)
    )
