"""The legacy CSV export of the history.

Two ways in. ``read_csv_history`` reads exported CSV files with Spark's CSV
source, every column as text. ``parse_csv_lines`` takes the export as a table
of (line_id, line) and turns it into typed history rows plus a quarantine of
the lines that do not parse, with their line_id; each line is split with a
regular expression that honours double quotes, so the work is row-local and
needs no shuffle apart from finding the header line.

In both, the first line is the header, a later line equal to it (ignoring
trailing spaces and carriage returns) is skipped, fields are trimmed of
surrounding spaces and carriage returns, and an empty field is null.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadtime.functions.timestamps import parse_iso
from leadtime.schema import HISTORY_COLUMNS, HISTORY_SCHEMA

# A comma followed by an even number of double quotes up to the end of the line.
_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'
_EDGE = r"^[ \r]+|[ \r]+$"
_QUOTED = r'^"([\s\S]*)"$'
_INT_TEXT = r"^[+-]?[0-9]+$"

TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in HISTORY_COLUMNS])
_HISTORY_TYPES = [(f.name, f.dataType) for f in HISTORY_SCHEMA.fields]


def read_csv_history(spark: SparkSession, path: str) -> DataFrame:
    """CSV files with a header row, all eleven columns as text, repeated header lines dropped."""
    df = (
        spark.read.schema(TEXT_SCHEMA)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", True)
        .option("ignoreTrailingWhiteSpace", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    df = df.select(*(F.nullif(F.trim(F.col(c), F.lit(" \r")), F.lit("")).alias(c) for c in HISTORY_COLUMNS))
    is_header = F.lit(True)
    for c in HISTORY_COLUMNS:
        is_header = is_header & (F.col(c) == F.lit(c))
    return df.where(~F.coalesce(is_header, F.lit(False)))


def clean_field(field: Column) -> Column:
    """Trim spaces and carriage returns, drop enclosing quotes (undoubling inner ones), empty to null."""
    trimmed = F.trim(field, F.lit(" \r"))
    n = F.length(trimmed)
    quoted = (n >= 2) & trimmed.startswith('"') & trimmed.endswith('"')
    inner = F.replace(trimmed.substr(F.lit(2), n - 2), F.lit('""'), F.lit('"'))
    return F.nullif(F.when(quoted, inner).otherwise(trimmed), F.lit(""))


def split_line(line: Column) -> Column:
    """The fields of one CSV line, cleaned."""
    return F.transform(F.split(line, _SPLIT, -1), clean_field)


@dataclass
class CsvParse:
    rows: DataFrame
    quarantine: DataFrame


def header_line(lines: DataFrame) -> tuple[int, str] | None:
    """(line_id, text) of the first line: a top-1 read, not a sort of the export."""
    first = lines.orderBy("line_id").select("line_id", "line").first()
    return None if first is None else (first["line_id"], first["line"])


def _header_names(header: str) -> list[str | None]:
    """Column names of a header line, cleaned like any field."""
    out = []
    for raw in re.split(_SPLIT, header):
        name = re.sub(_EDGE, "", raw)
        m = re.match(_QUOTED, name)
        out.append((m.group(1).replace('""', '"') if m else name) or None)
    return out


def parse_csv_lines(lines: DataFrame) -> CsvParse:
    """Typed history rows from a table of CSV lines, and the quarantine of lines that fail.

    Columns are taken by header name. Dates must be ``yyyy-MM-ddTHH:mm:ss``
    (a null order date is kept), IsFromSupplier an integer or empty, and a
    line must have as many fields as the header; other columns stay text
    exactly as written. The header is the one line read on the driver; every
    other line is parsed where it is stored.
    """
    head = header_line(lines)
    if head is None:
        empty = lines.sparkSession.createDataFrame([], TEXT_SCHEMA)
        return CsvParse(empty.select(*[F.lit(None).cast(t).alias(c) for c, t in _HISTORY_TYPES]),
                        lines.select("line_id", F.lit(None).cast("string").alias("reason")).limit(0))
    header_id, header = head
    names = _header_names(header)
    header_text = re.sub(r"[ \r]+$", "", header)
    body = lines.where(
        (F.col("line_id") != F.lit(header_id)) & (F.regexp_replace("line", r"[ \r]+$", "") != F.lit(header_text))
    )
    fields = body.select("line_id", split_line(F.col("line")).alias("f"))

    def by_name(name: str) -> Column:
        return F.get(F.col("f"), names.index(name)) if name in names else F.lit(None).cast("string")

    text = fields.select(
        "line_id",
        (F.size("f") == F.lit(len(names))).alias("width_ok"),
        *[by_name(c).alias(c) for c in HISTORY_COLUMNS],
    )
    receipt = parse_iso("date_receipt")
    order = parse_iso("date_orders")
    flag_ok = F.col("IsFromSupplier").isNull() | F.col("IsFromSupplier").rlike(_INT_TEXT)
    flag = F.when(F.col("IsFromSupplier").rlike(_INT_TEXT), F.col("IsFromSupplier").try_cast("int"))
    reason = (
        F.when(~F.col("width_ok"), F.lit("field_count"))
        .when(receipt.isNull(), F.lit("bad_date_receipt"))
        .when(F.col("date_orders").isNotNull() & order.isNull(), F.lit("bad_date_orders"))
        .when(~flag_ok | (F.col("IsFromSupplier").isNotNull() & flag.isNull()), F.lit("bad_is_from_supplier"))
    )
    checked = text.select(
        "line_id",
        reason.alias("reason"),
        receipt.alias("date_receipt"),
        order.alias("date_orders"),
        *[F.col(c) for c in HISTORY_COLUMNS[2:-1]],
        flag.alias("IsFromSupplier"),
    )
    rows = checked.where(F.col("reason").isNull()).select(*HISTORY_COLUMNS)
    quarantine = checked.where(F.col("reason").isNotNull()).select("line_id", "reason")
    return CsvParse(rows, quarantine)
