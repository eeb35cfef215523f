"""Stored versions of a table: every write is a new folder of plain Parquet files.

A store is a folder of ``version-<sequence>[-<label>]`` subfolders, and readers
take the newest one that Spark has marked complete. A job that reads version N
writes N + 1 and never touches N; what a failed write leaves behind is never
read, and the next write takes the next number.

Histories are partitioned by the month of receipt and sorted inside each file,
so a filter on the receipt date skips whole folders and row groups.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadtime.schema import HISTORY_COLUMNS, HISTORY_SCHEMA

MARKER = "_SUCCESS"
MONTH = "receipt_month"
SPLIT_SIZE, SORTED_SPLIT = "spark.sql.files.maxPartitionBytes", "32m"
BY_MONTH_SCHEMA = T.StructType([*HISTORY_SCHEMA.fields, T.StructField(MONTH, T.StringType())])
_NAME = re.compile(r"^version-(\d{10})(?:-(.+))?$")


@dataclass(frozen=True)
class Snapshot:
    sequence: int
    label: str | None
    path: str
    complete: bool


def _fs(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_snapshots(spark: SparkSession, store: str) -> list[Snapshot]:
    """Versions of a store in their order; an absent store has none."""
    fs, root = _fs(spark, store)
    if not fs.exists(root) or not fs.getFileStatus(root).isDirectory():
        return []
    found = []
    for status in fs.listStatus(root):
        name = _NAME.match(status.getPath().getName())
        path = f"{store.rstrip('/')}/{status.getPath().getName()}"
        if name:
            found.append(Snapshot(int(name.group(1)), name.group(2), path, path_exists(spark, f"{path}/{MARKER}")))
    return sorted(found, key=lambda s: s.sequence)


def newest_complete(spark: SparkSession, store: str) -> Snapshot | None:
    return next((s for s in reversed(list_snapshots(spark, store)) if s.complete), None)


def write_version(spark: SparkSession, rows: DataFrame, store: str, label: str | None = None,
                  partition_by: Sequence[str] = ()) -> Snapshot:
    """Write ``rows`` as the newest version of ``store``, unless that one carries ``label`` already."""
    versions = list_snapshots(spark, store)
    complete = [s for s in versions if s.complete]
    if label is not None and complete and complete[-1].label == label:
        return complete[-1]
    sequence = versions[-1].sequence + 1 if versions else 1
    path = f"{store.rstrip('/')}/version-{sequence:010d}" + (f"-{label}" if label else "")
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return Snapshot(sequence, label, path, True)


def _month(receipt: Column) -> Column:
    return F.substring(receipt.cast("string"), 1, 7)


def write_snapshot(spark: SparkSession, history: DataFrame, store: str, label: str | None = None) -> Snapshot:
    """Write ``history`` as the newest version of ``store``.

    A task sorts all that it reads, and rows take some twenty times as much
    memory as in Parquet. So stored rows are read in smaller splits than usual.
    """
    rows = history.select(*HISTORY_COLUMNS, _month(F.col("date_receipt")).alias(MONTH))
    usual = spark.conf.get(SPLIT_SIZE)
    spark.conf.set(SPLIT_SIZE, SORTED_SPLIT)
    try:
        return write_version(spark, rows.sortWithinPartitions(MONTH, "date_receipt"), store, label, [MONTH])
    finally:
        spark.conf.set(SPLIT_SIZE, usual)


def read_history(spark: SparkSession, location: str, since: dt.datetime | None = None) -> DataFrame:
    """The history at ``location``, from the receipts of ``since`` on if that is given.

    A store gives its newest complete version; one version, or a plain Parquet
    table of history rows, is read as it is.
    """
    newest = newest_complete(spark, location)
    if newest is None and list_snapshots(spark, location):
        raise FileNotFoundError(f"no complete version in {location}")
    path = newest.path if newest else location.rstrip("/")
    by_month = _NAME.match(path.rsplit("/", 1)[-1]) is not None
    rows = spark.read.schema(BY_MONTH_SCHEMA if by_month else HISTORY_SCHEMA).parquet(path)
    if since is not None:
        first = F.lit(since).cast("timestamp_ntz")
        rows = rows.where(F.col("date_receipt") >= first)
        rows = rows.where(F.col(MONTH) >= _month(first)) if by_month else rows
    return rows.select(*HISTORY_COLUMNS)
