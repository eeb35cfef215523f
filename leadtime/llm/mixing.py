"""A mix of sources in given proportions, on a low-discrepancy schedule.

Each source's documents, shuffled by a hash and laid end to end, are cut into
blocks of equal length. The mix is a row of slots for one block each. Slots
follow van der Corput points through the sources' cumulative shares, so at any
moment every source has had close to its share. A source's slots, ranked, take
its blocks in turn and start over when all are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadtime.llm.common import WORD, stored, sum_before

BLOCK_WORDS = 256
WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST = 2.0
# Slots that one row is expanded to at a time.
RUN = 1 << 15


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST) -> DataFrame:
    """(source, source_size, target) for ``sizes`` (source, size).

    The sources, in code point order with null last, repeat ``weights`` and
    divide ``share`` of all words by them. No target exceeds ``most`` times
    its source's size; what is left over goes to the others by weight.
    """
    everything = Window.partitionBy(F.lit(0))  # one row for each source
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = (F.row_number().over(everything.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    total = total.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place + 1).cast("int")))
    # Sources reach their limit in the order of size for weight; what the others divide shrinks by those limits.
    order = everything.orderBy(F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    limits = F.coalesce(F.sum(most * F.col("source_size")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - limits) / rest
    total = total.withColumns({"level": level, "limit": most * F.col("source_size")})
    full = F.col("limit") <= F.col("level") * F.col("weight")
    shared = F.max(F.when(~full, F.col("level"))).over(everything)
    return total.select("source", "source_size", F.when(full, F.col("limit")).otherwise(shared * F.col("weight")).alias("target"))


def _slots(goals: DataFrame, block: int) -> DataFrame:
    """(source, at, rank, block, words): every slot's point in [0, 2^62), and the block and words that it takes."""
    blocks = F.ceil(F.col("source_size") / block)
    wanted = F.round("target").cast("long")
    rounds, tail = F.floor(wanted / F.col("source_size")), wanted % F.col("source_size")
    goals = goals.where("source_size > 0").withColumns({
        "blocks": blocks, "n_slots": rounds * blocks + F.ceil(tail / block), "last": tail % block})
    before = Window.orderBy(F.asc_nulls_last("source"))  # one row for each source
    goals = goals.withColumn("cell", F.sum("n_slots").over(before) - F.col("n_slots"))
    bits = F.length(F.bin(F.sum("n_slots").over(Window.partitionBy(F.lit(0)))))
    goals = goals.withColumn("bits", bits).where("n_slots > 0")
    runs = goals.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_slots") - 1, F.lit(RUN).cast("long"))))
    # As many tasks as there are runs: adaptive execution would merge the few small rows before they are expanded.
    runs = runs.repartition(max(1, runs.count()), "source", "run")
    cells = runs.withColumn("nth", F.explode(F.sequence(F.col("run"), F.least(F.col("run") + RUN, "n_slots") - 1)))
    # The cell's binary digits reversed: the van der Corput point that falls into it.
    digits = F.reverse(F.lpad(F.bin(F.col("cell") + F.col("nth")), F.col("bits"), F.lit("0")))
    point = F.conv(F.rpad(digits, 62, "0"), 2, 10).cast("long")
    slots = cells.select("source", "blocks", "n_slots", "last", point.alias("at"), F.lit(1).alias("one"))
    ranked = sum_before(slots, "source", "at", "one", "rank")
    is_cut = (F.col("rank") == F.col("n_slots") - 1) & (F.col("last") > 0)
    return ranked.select("source", "at", "rank", (F.col("rank") % F.col("blocks")).alias("block"),
                         F.when(is_cut, F.col("last")).otherwise(F.lit(block)).alias("words"))


def mixed(docs: DataFrame, block: int = BLOCK_WORDS, seed: int = 0, weights=WEIGHTS, share: float = SHARE,
          most: float = MOST) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (row, doc_id, source, text) and the sizes it rests on.

    The mix has a row for each part of a document in a slot: at (sorting by it
    gives the mix's order), source, row, doc_id, first_word (0-based) and words.
    The sizes are row, doc_id, source, size, source_size and target. Null texts
    count as empty and are in no slot; rows without a source are a source of
    their own; ``row`` tells repeated rows apart. Another run gives the same mix.
    """
    sizes = docs.select("row", "doc_id", F.col("source").cast("string"), n_words(F.col("text").cast("string")).alias("size"))
    sizes = stored(sizes.withColumn("turn", F.xxhash64("doc_id", "size", F.lit(seed))), "document-sizes")
    goals = stored(targets(sizes, weights, share, most), "source-targets")
    laid = sum_before(sizes.where("size > 0"), "source", "turn", "size", "from")
    last = F.col("from") + F.col("size") - 1
    parts = laid.withColumn("block", F.explode(F.sequence(F.floor(F.col("from") / block), F.floor(last / block))))
    begin = F.greatest("from", F.col("block") * block)
    parts = parts.select("source", "block", "row", "doc_id", (begin - F.col("from")).alias("first_word"),
                         (begin - F.col("block") * block).alias("begin"),
                         (F.least(last + 1, (F.col("block") + 1) * block) - begin).alias("length"))
    slots = _slots(goals, block).withColumnsRenamed({"source": "s", "block": "b"})
    # The planner takes the expanded slots for a few rows; a merge join keeps them from being broadcast.
    mix = parts.join(slots.hint("merge"), F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    words = F.least("length", F.col("words") - F.col("begin"))
    mix = mix.select("at", "source", "row", "doc_id", "first_word", words.alias("words")).where("words > 0")
    goals = goals.withColumnRenamed("source", "s")
    return mix, sizes.drop("turn").join(goals, F.col("source").eqNullSafe(F.col("s"))).drop("s")
