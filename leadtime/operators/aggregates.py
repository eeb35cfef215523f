"""Whole-table aggregates: time bounds, distinct counts, distinct values and column profiles.

Each runs as a single aggregate over one scan; results are one row or one row
per column, however large the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def time_bounds(df: DataFrame, column: str = "date_receipt") -> DataFrame:
    """Earliest and latest value of ``column`` and the row count, with no sort."""
    return df.agg(
        F.min(column).alias("first_receipt"),
        F.max(column).alias("last_receipt"),
        F.count(F.lit(1)).cast("long").alias("rows"),
    )


def count_distinct(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Exact number of distinct non-null values per column, text compared exactly.

    ``columns`` maps output names to input columns. Spark plans the distinct
    counts as one expand-and-aggregate, de-duplicating values map-side first.
    """
    return df.agg(*[F.count_distinct(col).cast("long").alias(out) for out, col in columns.items()])


def approx_count_distinct(df: DataFrame, columns: dict[str, str], lg_config_k: int = 14) -> DataFrame:
    """Estimated number of distinct non-null values per column, from mergeable HLL sketches.

    Each task builds a DataSketches HLL sketch of at most ``2 ** lg_config_k``
    registers and the sketches merge map-side, so the table reduces to one
    small state per task. The sketch keeps exact hash lists while a column has
    few distinct values, so counts in the thousands come out exact; at
    ``lg_config_k=14`` larger counts are within about 1 %.
    """
    return df.agg(*[
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_config_k)).cast("long").alias(out)
        for out, col in columns.items()
    ])


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct values of each column as text, null counting as one value."""
    tagged = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                            for c in columns])).alias("t")
    )
    return tagged.select("t.column_name", "t.value").distinct()


def profile_columns(df: DataFrame) -> DataFrame:
    """Row count, and type and non-null count per column, one row per column in order."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).cast("long").alias("__rows"),
        *[F.count(F.col(f"`{f.name}`")).cast("long").alias(f"__nn{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(i).cast("int").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__nn{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.explode(entries).alias("e"), "__rows").select(
        "e.position", "e.column_name", "e.data_type", "e.non_null", F.col("__rows").alias("rows")
    )
