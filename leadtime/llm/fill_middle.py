"""Fill-in-the-middle examples: a text cut twice at line ends, its middle moved to the end.

The cuts are drawn as ranks of lines, while texts are stored as characters. An
indexable skip list finds the one from the other: its lowest lane has every
line, each lane above skips over ``FAN`` entries of the one below, and every
entry knows how many lines and how many characters it spans. Descending by the
spanned lines leads to the exact place of any rank in a few steps.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.llm.common import record_batches

LINE = re.compile(r"[^\n]*\n|[^\n]+")
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
PLAIN, PSM, SPM = "plain", "psm", "spm"
FAN = 16


class SkipList:
    """Units of given widths in a row; ``start(rank)`` is the summed width of the units before one."""

    def __init__(self, widths: list[int], fan: int = FAN) -> None:
        self.fan = fan
        # From the lowest lane up: how many units, and how much width, each entry spans.
        self.lanes = [([1] * len(widths), widths)]
        while len(widths) > fan:
            starts = range(0, len(widths), fan)
            units, widths = ([sum(spans[i : i + fan]) for i in starts] for spans in self.lanes[-1])
            self.lanes.append((units, widths))

    def start(self, rank: int) -> int:
        at = before = width = 0
        for units, widths in reversed(self.lanes):
            at *= self.fan
            while at < len(units) and before + units[at] <= rank:
                before += units[at]
                width += widths[at]
                at += 1
        return width


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers under 2^32 that belong to the document; a null id counts as an empty text."""
    digits = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digits[i : i + 8], 16) for i in range(0, 32, 8)]


def rearranged(text: str, drawn: list[int], rate: int, spm_rate: int) -> tuple[int, str, int | None, int | None, str]:
    """(lines, form, characters of the prefix, of the middle, output) of one whole text."""
    widths = [m.end() - m.start() for m in LINE.finditer(text)]
    n = len(widths)
    if not text or any(mark in text for mark in MARKS) or drawn[2] % 100 >= rate:
        return n, PLAIN, None, None, text
    lines = SkipList(widths)
    a, b = sorted(lines.start(h % (n + 1)) for h in drawn[:2])
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if drawn[3] % 100 < spm_rate:
        return n, SPM, a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, PSM, a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm_rate: int = 50) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) of every row of ``docs`` (doc_id, text).

    ``rate`` percent of the texts are rearranged, ``spm_rate`` percent of those
    with the suffix first. Null and empty texts, and texts that hold one of the
    marks, stay plain. The cuts depend on ``doc_id`` and ``seed`` alone, so rows
    that repeat give the same output. Other columns are ignored; no rows give none.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = pa.schema([("doc_id", batch.schema.field("doc_id").type), ("n", pa.int64()), ("form", pa.string()),
                                ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])
            ids, texts = batch["doc_id"].to_pylist(), batch["text"]
            rows = ((i, *rearranged(t.as_py() or "", draws(i, seed), rate, spm_rate)) for i, t in zip(ids, texts, strict=True))
            yield from record_batches(rows, schema, 500)

    texts = docs.select("doc_id", F.col("text").cast("string"))
    return texts.mapInArrow(
        of_batches, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    part = F.split(output, "|".join(MARKS))  # an empty text before the first mark, then the three parts

    def joined(*order: int) -> Column:
        return F.concat(*(F.get(part, F.lit(i)) for i in order))

    return F.when(form == PSM, joined(1, 3, 2)).when(form == SPM, joined(2, 3, 1)).otherwise(output)
