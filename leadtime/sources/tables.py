"""Readers of the stored tables under their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtime.schema import (
    FEED_RESPONSE_SCHEMA,
    HISTORY_SCHEMA,
    REFRESH_RUN_SCHEMA,
    table_path,
)


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def history_table(spark: SparkSession, folder: str, name: str = "receipt_history") -> DataFrame:
    """A history table under the declared eleven-column schema."""
    return read_parquet(spark, table_path(folder, name), HISTORY_SCHEMA)


def feed_responses_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "feed_responses"), FEED_RESPONSE_SCHEMA)


def refresh_runs_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet(spark, table_path(folder, "refresh_runs"), REFRESH_RUN_SCHEMA)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any other stored table, with the schema kept in its files."""
    return read_parquet(spark, table_path(folder, name))
