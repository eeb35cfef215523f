"""Removal of passages that documents repeat line by line.

Lines are cut into pieces of up to 16 words, counted from the line's start, and
every three consecutive pieces of a text form a window, be they three short
lines or one long one. A window that occurred before, in a document of a lower
id or further up in the same one, marks the pieces it covers; overlapping
windows so mark whole passages, which go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.llm.common import numbered, once, stored

WINDOW_PIECES = 3
# Up to 16 words with the spaces around them.
PIECE = r"\s*+(?:\S++\s*+){1,16}"


def pieces(lines: Column) -> Column:
    """The pieces of all ``lines`` in order, each with the place of its line; a line without words is one piece."""

    def of_line(line: Column, place: Column) -> Column:
        cut = F.when(line.rlike(r"\S"), F.regexp_extract_all(line, F.lit(PIECE), F.lit(0))).otherwise(F.array(line))
        return F.transform(cut, lambda piece: F.struct(place.alias("line"), piece.alias("text")))

    return F.flatten(F.transform(lines, of_line))


def _worded(texts: Column) -> Column:
    """Places of the pieces with words."""
    marked = F.transform(texts, lambda x, i: F.when(x.rlike(r"\S"), i))
    return F.array_compact(marked)


def repeated_pieces(texts: DataFrame, width: int = WINDOW_PIECES) -> DataFrame:
    """(row, covered): which pieces repeated windows cover.

    ``texts`` has row, doc_id and pieces (an array of texts). Windows pass over
    pieces without words, so ``covered`` counts those with words only, from 0;
    outer spaces do not count.
    """
    worded = F.transform(F.filter("pieces", lambda x: x.rlike(r"\S")), lambda x: F.trim(x))
    texts = texts.select("row", "doc_id", worded.alias("pieces"))
    hashes = texts.select("row", "doc_id", F.transform("pieces", lambda x: F.xxhash64(x)).alias("p"),
                          F.transform("pieces", lambda x: F.xxhash64(F.lit(1), x)).alias("q"))

    def window(i: Column) -> Column:
        return F.struct(i.alias("at"), *(F.xxhash64(*(F.get(h, i + k) for k in range(width))).alias(name) for h, name in (("p", "a"), ("q", "b"))))

    starts = F.sequence(F.lit(0), F.size("p") - width)
    windows = hashes.where(F.size("p") >= width).select("row", "doc_id", F.inline(F.transform(starts, window)))
    # Most windows occur once. Counts by half of the hash sort them out before the places are compared. What the joins
    # look up is stored first, so that adaptive execution can send it to all tasks or split the task of a very common window.
    often = stored(windows.groupBy(F.col("a").alias("k")).count().where("count > 1").select("k"), "repeated-hashes")
    windows = stored(windows.join(often, F.col("a") == F.col("k"), "left_semi"), "repeated-windows")
    here = F.struct(F.col("doc_id"), F.col("row"), F.col("at"))
    first = windows.groupBy(F.col("a").alias("c"), F.col("b").alias("d")).agg(F.min(here).alias("first"), F.count("*").alias("n")).where("n > 1")
    first = stored(first, "first-windows")
    later = windows.join(first, (F.col("a") == F.col("c")) & (F.col("b") == F.col("d"))).where(
        (F.col("row") != F.col("first.row")) | (F.col("at") != F.col("first.at")))
    places = F.collect_set("at")
    return later.groupBy("row").agg(places.alias("starts")).select(
        "row", F.array_distinct(F.flatten(F.transform("starts", lambda i: F.sequence(i, i + width - 1)))).alias("covered"))


def _kept(every: Column) -> Column:
    """The pieces that stay: neither covered nor blank ones right behind a covered one."""

    def of_places(worded: Column) -> Column:
        gone = F.transform("covered", lambda i: F.sequence(F.get(worded, i), F.coalesce(F.get(worded, i + 1), F.size(every)) - 1))
        return F.transform(F.array_except(F.sequence(F.lit(0), F.size(every) - 1), F.flatten(gone)), lambda i: F.get(every, i))

    return once(_worded(every["text"]), of_places)


def _joined(kept: Column) -> Column:
    """The text of the ``kept`` pieces, with a line feed wherever the line changes."""

    def with_break(piece: Column, i: Column) -> Column:
        return F.concat(F.when(F.get(kept, i - 1)["line"] != piece["line"], "\n").otherwise(""), piece["text"])

    return F.array_join(F.transform(kept, with_break), "")


def without_repeats(docs: DataFrame, width: int = WINDOW_PIECES) -> DataFrame:
    """``docs`` without the passages that occurred before; adds n_lines and n_removed, the lines that went whole.

    Of a long line only the repeated pieces go, and blank lines go with the
    passage before them. A text of fewer than ``width`` pieces with words stays
    as it is, and so do null texts; no rows give none. A document that loses every
    line keeps an empty text. Repeated rows count as later occurrences. All
    columns of ``docs`` return, but for older ones named n_lines and n_removed.
    """
    docs = docs.drop("n_lines", "n_removed")
    rows = numbered(docs, "numbered-documents")
    whole = F.col("doc.text").cast("string")
    split = F.split(whole, "\n")
    found = repeated_pieces(rows.select("row", "doc.doc_id", pieces(split)["text"].alias("pieces")), width)
    joined = rows.join(found.withColumnRenamed("row", "r"), F.col("row") == F.col("r"), "left")
    kept = once(pieces(split), _kept)
    result = once(kept, lambda left: F.struct(
        _joined(left).alias("text"), (F.size(split) - F.size(F.array_distinct(left["line"]))).alias("n_removed")))
    cleaned = joined.withColumn("cleaned", F.when(F.col("covered").isNotNull(), result))
    text = F.when(F.col("covered").isNull(), whole).otherwise(F.col("cleaned.text"))
    return cleaned.select(
        *(text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns),
        F.coalesce(F.size(split), F.lit(0)).alias("n_lines"), F.coalesce("cleaned.n_removed", F.lit(0)).alias("n_removed"))
