"""Licence names against a plain search, and notices planted in made-up prose."""

from __future__ import annotations

import random
import re

from leadtime.llm import licenses

SCHEMA = "doc_id long, text string, word string, row string"


def _names(text: str | None) -> tuple[int, list[int], list[str]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(licenses.WORD, lower)
    places, labels = [], set()
    for phrase, label in licenses.NAMES.items():
        parts = phrase.split()
        found = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        places += found
        labels |= {label} if found else set()
    return len(words), sorted(places), sorted(labels)


def test_names_equal_a_plain_search(spark):
    rng = random.Random(3)
    words = ["mit", "MIT", "license", "License,", "apache", "general", "public", "GENERAL public license", "é", "x\x00y", "\n"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(150)]
    texts += [None, "", " \t", "mit-license", "Mit License", "ＭIT license", "summit license", "mit license " * 20_000]
    rows = [(i, t, "w", "r") for i, t in enumerate(texts)] + [(0, texts[0], None, None)]
    found = licenses.license_scan(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    for r in found:
        assert (r["n_words"], r["places"], r["named"]) == _names(texts[r["doc_id"]])


def test_notices_are_found_by_place(spark):
    rng = random.Random(8)
    # Made-up prose that uses many of the notices' words, in no order.
    common = sorted({w for _, notice, _ in licenses.NOTICES for w in re.findall(licenses.WORD, notice.lower())} - {"license", "cc"})

    def prose(n: int) -> str:
        return " ".join(rng.choices([*common, *"abcdefghijklmnop"], k=n))

    rows = [(i, prose(400), "", "") for i in range(100)]
    rows += [(1000 + k, f"{prose(50)}\n{notice.upper()}.\n{prose(3000)}", "", "") for k, (_, notice, _) in enumerate(licenses.NOTICES)]
    bsd = licenses.NOTICES[1][1].replace("and use", "and (by Example & Sons) use")  # words put in
    rows += [(2000, f"{licenses.NOTICES[0][1]}\n{prose(9)}\n{bsd}", "", "")]
    rows += [(2001, " ".join(reversed(licenses.NOTICES[0][1].split())), "", "")]
    found = {r["doc_id"]: r for r in licenses.license_scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(found[i]["noticed"] == [] for i in [*range(100), 2001])
    for k, (label, _, _) in enumerate(licenses.NOTICES):
        assert found[1000 + k]["noticed"] == [label]
    assert found[2000]["noticed"] == ["bsd", "mit"]
    assert licenses.license_scan(spark.createDataFrame([], SCHEMA)).count() == 0
