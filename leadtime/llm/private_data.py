"""Personal data in texts, found also where it is disguised.

A first pass finds plainly written identifiers. A second one rewrites
disguises - look-alike letters and digits, spelled digits, "at" and "dot" for
@ and . - keeps for every rewritten character the place that it came from,
searches the rewritten text and maps what it finds back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

# Letters of other scripts that look like Latin ones, and what they look like.
LOOKALIKES = dict(zip(
    "АВЕКМНОРСТХаеорсухіјѕԁɡΑΒΕΖΗΙΚΜΝΟΡΤΥΧο",
    "ABEKMHOPCTXaeopcyxijsdgABEZHIKMNOPTYXo",
    strict=True,
))
DIGIT_NAMES = {
    "zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
    "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9",
}
_NAME = "|".join(DIGIT_NAMES)
# Runs of spelled digits stand for a number only when long, alone or among written digits.
_SPELLED = re.compile(rf"(?i)(?<!\w)(plus |\+ )?(?:(?:{_NAME}|[0-9]+)[ .,-]{{1,2}}){{3,}}(?:{_NAME}|[0-9]+)(?!\w)")
_ONE_NAME = re.compile(rf"(?i)(?<![A-Za-z])(?:{_NAME})(?![A-Za-z])")
_GAP = re.compile(r"[ .,-]{1,2}")
_LINK = r"\s?[\[({{<]\s?{0}\s?[\])}}>]\s?"
_AT = re.compile(r"(?i)" + _LINK.format("at"))
_DOT = re.compile(r"(?i)" + _LINK.format("dot"))
# Plain words "at" and "dot" only in the shape "name at host dot ending".
_PLAIN = re.compile(r"(?i)(?<=[\w])( at )[A-Za-z0-9-]{1,63}(?:( dot )[A-Za-z0-9-]{1,63})+(?![\w@])")
# Before a written host, "at" stands for @ only after a name with a digit or a mark in it.
_HOST = re.compile(r"(?i) at (?=[a-z0-9-]{1,63}\.[a-z0-9])")
_NAME_MARK = re.compile(r"[0-9._%+-][A-Za-z0-9_%+-]*$")
_PLAIN_DOT = re.compile(r"(?i) dot ")
_HINT = re.compile(r"(?i)[\[({<]\s?(?:at|dot)\s?[\])}>]| dot | at [a-z0-9-]+\.|(?:" + _NAME + r")[ .,-]")


class _PlainLetters(dict):
    """ASCII characters for look-alikes and for compatibility forms such as full-width digits."""

    def __missing__(self, code: int) -> int:
        c = chr(code)
        plain = LOOKALIKES.get(c) or unicodedata.normalize("NFKC", c)
        self[code] = ord(plain) if code > 127 and len(plain) == 1 and plain.isascii() else code
        return self[code]


_PLAIN_LETTERS = _PlainLetters()


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def find_plain(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of identifiers as written, in order of kind and start.

    Each search runs in time linear in the text, however long a run of
    letters or digits is.
    """
    spans = []
    free = 0
    if "@" in text:
        for m in _DOMAIN.finditer(text):
            before = text[max(free, text.rfind("@", free, m.start()) + 1) : m.start()]
            length = len(before) - len(before.rstrip(_LOCAL))
            if length:
                spans.append((0, m.start() - length, m.end()))
                free = m.end()
    if text.count(".") > 2:
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split(".")):
                spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 15:
            digits = _NOT_DIGIT.sub("", m[0])
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append((2, *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                spans.append((3, *m.span()))
    return spans


def _disguises(text: str) -> Iterator[tuple[int, int, str]]:
    """(start, end, plain form) of disguised pieces, possibly overlapping."""
    for pattern, plain in ((_AT, "@"), (_DOT, ".")):
        for m in pattern.finditer(text):
            yield *m.span(), plain
    for m in _PLAIN.finditer(text):
        yield *m.span(1), "@"
        for d in _PLAIN_DOT.finditer(text, m.end(1), m.end()):
            yield *d.span(), "."
    for m in _HOST.finditer(text):
        if _NAME_MARK.search(text, max(0, m.start() - 64), m.start()):
            yield *m.span(), "@"
    for m in _SPELLED.finditer(text):
        if m[1]:
            yield *m.span(1), "+"
        names = list(_ONE_NAME.finditer(text, *m.span()))
        for d in names:
            yield *d.span(), DIGIT_NAMES[d[0].lower()]
        # Cards and phones allow one space between digits; the dots of an IP address stay.
        gaps = list(_GAP.finditer(text, m.end(1) if m[1] else m.start(), m.end())) if names else []
        if [g[0] for g in gaps] != ["."] * 3:
            yield from ((*g.span(), " ") for g in gaps if g[0] not in (" ", "-"))


def undisguise(text: str) -> tuple[str, np.ndarray] | None:
    """The text in plain form and the source place of each of its characters, or None if nothing is disguised.

    The places end with the length of ``text``.
    """
    same_length = text if text.isascii() else text.translate(_PLAIN_LETTERS)
    pieces = sorted(_disguises(same_length)) if _HINT.search(same_length) else []
    if not pieces and same_length == text:
        return None
    out, places, at = [], [], 0
    for start, end, plain in pieces:
        if start >= at:
            out += same_length[at:start], plain
            places += np.arange(at, start), np.array([start])
            at = end
    out.append(same_length[at:])
    places.append(np.arange(at, len(text) + 1))
    return "".join(out), np.concatenate(places)


def find_all(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Spans as written, and those with the disguised ones that reach beyond them, both in order."""
    plain = find_plain(text)
    if (clear := undisguise(text)) is None:
        return plain, plain
    clear_text, places = clear
    spans = set(plain)
    taken = sorted((start, end) for _, start, end in plain)
    starts = np.array([s for s, _ in taken], np.int64)
    # The furthest end of the spans up to each one.
    reach = np.maximum.accumulate(np.array([e for _, e in taken], np.int64))
    for kind, start, end in find_plain(clear_text):
        # The span ends where the character after its last one begins.
        start, end = int(places[start]), int(places[end])
        i = int(np.searchsorted(starts, start, "right"))
        if i == 0 or reach[i - 1] < end:
            spans.add((kind, start, end))
    return plain, sorted(spans)


def private_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, written, spans) of every row's whole text.

    ``written`` lists plainly written identifiers and ``spans`` adds disguised
    ones, each as kind:start:end in code points with the end excluded. Null
    texts count as empty; repeated rows each return; other columns are ignored.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = [find_all(x.as_py() or "") for x in batch["text"]]
            lists = (pa.array([[f"{KINDS[k]}:{s}:{e}" for k, s, e in spans[i]] for spans in both], pa.list_(pa.string()))
                     for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *lists], ["doc_id", "written", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string"))
    return texts.mapInArrow(of_batches, f"doc_id {kind}, written array<string>, spans array<string>")
