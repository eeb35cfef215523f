"""Fill-in-the-middle examples against plain cutting, and back to the text they came from."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from leadtime.llm import fill_middle


def test_skip_list_finds_every_rank():
    rng = random.Random(2)
    for n in (0, 1, 3, 4, 5, 16, 17, 64, 65, 300):
        widths = [rng.randint(1, 50) for _ in range(n)]
        for fan in (2, 4, 16):
            lines = fill_middle.SkipList(widths, fan)
            assert [lines.start(rank) for rank in range(n + 1)] == [sum(widths[:rank]) for rank in range(n + 1)]


def test_examples_are_cut_at_lines_and_restore_their_texts(spark):
    # Made-up texts: with and without a last line feed, blank lines, marks, characters of four bytes, one of 100,000 lines.
    texts = [None, "", "a", "a\n", "\n\n\n", "a\nb\nc", "a<P>b\nc", "<S\n>\n<M", "é😀\n日本\n" * 5, "x y\n" * 100_000, *["a\nbb\nccc\n"] * 40]
    rows = [(i, t, "other") for i, t in enumerate(texts)] + [(5, "a\nb\nc", "again"), (None, "no\nid", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    found = fill_middle.fill_in_middle(docs)
    found = found.withColumn("back", fill_middle.restored(F.col("output"), F.col("form"))).collect()
    assert sorted(r["back"] for r in found) == sorted(t or "" for _, t, _ in rows)
    for r in found:
        text = r["back"]
        lines = text.splitlines(keepends=True)
        assert r["n"] == len(lines)
        if not text or "<P>" in text:
            assert (r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == ("plain", None, None, text)
            continue
        drawn = fill_middle.draws(r["doc_id"], 7)
        low, high = sorted(h % (len(lines) + 1) for h in drawn[:2])
        prefix, middle, suffix = ("".join(part) for part in (lines[:low], lines[low:high], lines[high:]))
        assert (r["prefix_chars"], r["middle_chars"]) == (len(prefix), len(middle))
        expected = f"<P>{prefix}<S>{suffix}<M>{middle}" if r["form"] == "psm" else f"<S>{suffix}<P>{prefix}<M>{middle}"
        assert r["output"] == expected
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    plain = fill_middle.fill_in_middle(docs, rate=0)
    assert {r["form"] for r in plain.collect()} == {"plain"}
    assert fill_middle.fill_in_middle(docs.where("false")).count() == 0
