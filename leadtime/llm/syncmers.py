"""Document fingerprints from closed syncmers.

A text is read as a row of tokens. A run of five tokens is an anchor when the
smallest token hash in it stands at one of its ends. That depends on the run
alone, so an edit elsewhere in the text leaves the anchor in place, and two
texts that share a passage share its anchors. At least one of any five runs in
a row is an anchor, so every passage has some, however long the text is.

The fingerprint is the row of anchors with their distances. Texts are compared
by pairs of neighbouring anchors that lie equally far apart in both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadtime.llm.common import once

# Words, long ones in parts; each character of scripts written without spaces.
TOKEN = (r"[\p{IsIdeographic}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
         r"|[^\s\p{IsIdeographic}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]{1,8}")
RUN = 5
HASH_BITS = 32
_NONE = "array<bigint>"


def anchors(text: Column) -> Column:
    """The text's closed syncmers in order, each as its place in tokens times 2^32 plus its hash.

    A text without any has one for all its tokens.
    """

    def packed(place: Column | int, tokens: Column) -> Column:
        low = F.xxhash64(tokens).bitwiseAND(F.lit((1 << HASH_BITS) - 1))
        return F.shiftleft(F.lit(place).cast("long"), HASH_BITS).bitwiseOR(low)

    def of_hashes(h: Column) -> Column:
        def anchor(i: Column) -> Column:
            first, *inner, last = (F.get(h, i + k) for k in range(RUN))
            return F.when(F.least(first, last) <= reduce(F.least, inner), packed(i, F.slice(h, i + 1, RUN)))

        runs = F.array_compact(F.transform(F.sequence(F.lit(0), F.size(h) - RUN), anchor))
        found = F.when(F.size(h) >= RUN, runs).otherwise(F.array().cast(_NONE))
        return once(found, lambda f: F.when((F.size(f) == 0) & (F.size(h) > 0), F.array(packed(0, h))).otherwise(f))

    tokens = F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))
    return once(F.transform(tokens, lambda t: F.xxhash64(t)), of_hashes)


def _place(anchor: Column) -> Column:
    return F.shiftright(anchor, HASH_BITS)


def fingerprint(text: Column) -> Column:
    """The text's anchors in order, each as its distance from the one before times 2^32 plus its hash."""
    return once(anchors(text), lambda found: F.transform(
        found, lambda a, i: a - F.shiftleft(_place(F.coalesce(F.get(found, i - 1), F.lit(0))), HASH_BITS)))


def pairs(found: Column) -> Column:
    """A hash for every two neighbouring anchors and their distance; a lone anchor stands for itself."""
    low = F.lit((1 << HASH_BITS) - 1)
    both = F.transform(F.slice(found, 2, F.greatest(F.size(found) - 1, F.lit(0))),
                       lambda a, i: F.xxhash64(F.get(found, i).bitwiseAND(low), a))
    return F.when(F.size(found) == 1, found).otherwise(F.array_distinct(both))


def likeness(a: Column, b: Column) -> Column:
    """Share of the anchor pairs of two fingerprints that are in both: 1 for equal texts, near 0 for unrelated ones."""

    def of_pairs(both: Column) -> Column:
        total = F.size(both[0]) + F.size(both[1])
        return F.when(total == 0, 1.0).otherwise(2 * F.size(F.array_intersect(both[0], both[1])) / total)

    return F.when(a == b, 1.0).otherwise(once(F.array(pairs(a), pairs(b)), of_pairs))


def shared_places(a: Column, b: Column) -> Column:
    """Where the passages that both texts have begin in the first: places in tokens of the anchor pairs found in both."""

    def of_common(common: Column) -> Column:
        ends = F.transform(a, lambda x, i: F.struct(x.alias("anchor"), i.alias("i")))
        shared = F.filter(ends, lambda x: (x["i"] > 0) & F.array_contains(common, F.xxhash64(
            F.get(a, x["i"] - 1).bitwiseAND(F.lit((1 << HASH_BITS) - 1)), x["anchor"])))
        return F.transform(shared, lambda x: F.aggregate(
            F.slice(a, 1, x["i"]), F.lit(0).cast("long"), lambda place, y: place + _place(y)))

    return once(F.array_intersect(pairs(a), pairs(b)), of_common)


def as_text(found: Column) -> Column:
    """Nine hexadecimal digits for each anchor: one for its distance, eight for its hash."""
    return F.array_join(F.transform(found, lambda a: F.lpad(F.lower(F.hex(a)), 9, "0")), "")


def fingerprinted(docs: DataFrame) -> DataFrame:
    """(doc_id, text, fingerprint) of every row's whole text; null texts count as empty.

    Repeated rows each return; other columns are ignored; no rows give none.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select("doc_id", text.alias("text")).withColumn("fingerprint", fingerprint(F.col("text")))


def with_next(docs: DataFrame, columns: list[str], parts: int) -> DataFrame:
    """``docs`` with next_<column>: the values of the row with the next smaller doc_id, after the smallest the largest.

    Ids are cut into ``parts`` ranges at ids that occur. The row at the upper
    end of a range also goes to the range above as that one's last neighbour,
    so each range finds its neighbours by itself.
    """
    cuts = docs.agg(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10_000), F.max("doc_id")).first()
    if cuts[1] is None:
        cuts = ([], 0)
    ends = F.array(*(F.lit(c).cast("long") for c in sorted({*cuts[0]} - {cuts[1]}))).cast("array<bigint>")
    own = F.size(F.filter(ends, lambda end: end < F.col("doc_id")))
    own = F.greatest(own, F.lit(0))
    places = F.array(
        F.struct(own.alias("part"), F.lit(0).alias("extra")),
        F.when(F.array_contains(ends, F.col("doc_id")), F.struct((own + 1).alias("part"), F.lit(1).alias("extra"))),
        F.when(F.col("doc_id") == cuts[1], F.struct(F.lit(0).alias("part"), F.lit(2).alias("extra"))),
    )
    dealt = docs.withColumn("place", F.explode(F.array_compact(places)))
    order = Window.partitionBy("place.part").orderBy("place.extra", F.desc_nulls_last("doc_id"), *columns)
    found = dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return found.where("place.extra = 0").drop("place")
