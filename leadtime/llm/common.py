"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadtime.sources.storage import run_folder

# A word is a run of anything but space, tab, line feed, vertical tab, form feed and return.
WORD = r"[^\x20\x09-\x0D]+"


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder of the shared storage and read back.

    Later steps read the files instead of computing ``df`` again, also after
    executors are lost, and may read single columns.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame, name: str, **columns: Column) -> DataFrame:
    """``docs`` stored as one struct column ``doc``, with a distinct ``row`` number and ``columns``.

    The number tells repeated rows apart, and the struct keeps the columns of
    ``docs`` from clashing with those that an operator adds.
    """
    return stored(
        docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"),
                    *(c.alias(k) for k, c in columns.items())),
        name,
    )


def content_key(docs: DataFrame) -> Column:
    """A text of 128 hashed bits that only rows with the same value in every column share."""
    parts = [part for c in docs.columns for part in (F.col(c).isNull(), F.col(c))]
    return F.concat(F.hex(F.xxhash64(*parts)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), *parts)))


def record_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    """Tuples gathered into Arrow batches of ``size`` rows."""
    chunk: list[tuple] = []
    for row in rows:
        chunk.append(row)
        if len(chunk) >= size:
            yield _batch(chunk, schema)
            chunk = []
    if chunk:
        yield _batch(chunk, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def sum_before(df: DataFrame, key: str, order: str, value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` over the rows of the same ``key`` with a smaller ``order``.

    ``order`` is a long spread evenly over its whole range, such as a hash. Its
    highest bits cut a key's rows into 2,048 slices whose totals are summed
    first, so no task holds all rows of a key. Neither side of the join that
    adds the totals is bounded, so neither may be broadcast.
    """
    sliced = df.withColumn("_slice", F.shiftright(order, 53))
    totals = sliced.groupBy(F.col(key).alias("_k"), F.col("_slice").alias("_s")).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy("_k").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_k", "_s", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(key, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        sliced.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(totals.hint("merge"), F.col(key).eqNullSafe(F.col("_k")) & (F.col("_slice") == F.col("_s")))
        .withColumn(name, F.col("_within") + F.col("_before"))
        .drop("_slice", "_within", "_k", "_s", "_before")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b): the smallest node that it reaches.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, then its smaller ones and itself, to its smallest neighbour.
    Each step's edges are checkpointed in the shared folder.
    """
    edges = _oriented(edges).checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        edges = _tied(both, both.where("b > a")).checkpoint()
        edges = _tied(edges, edges.union(edges.select("a", "a"))).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
    return roots.union(edges.select("b", "b").distinct())


def _tied(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Each ``moved`` row's b tied to the smallest of a and a's ``neighbours``."""
    low = neighbours.groupBy(F.col("a").alias("n")).agg(F.least(F.min("b"), F.min("a")).alias("low"))
    # Stored, so that adaptive execution can split the join's task for a node with very many neighbours.
    low = low.checkpoint()
    return _oriented(moved.join(low, F.col("a") == F.col("n")).select(F.col("b").alias("a"), F.col("low").alias("b")))


def _oriented(edges: DataFrame) -> DataFrame:
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
