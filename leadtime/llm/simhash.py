"""Near-duplicate texts by SimHash fingerprints and a Gray-ordered hierarchical index.

A fingerprint has 64 bits; each is the majority vote of the XXH64 hashes of
the text's word shingles. Texts whose fingerprints differ in few bits are
linked, and linked texts form groups.

Fingerprints are dealt out so that any two within the distance meet: cut into
blocks, they must agree in some of them, so every choice of that many blocks
makes a key. Among the fingerprints of a key, sorting by Gray rank puts similar
bit patterns side by side. Runs of them form nodes, runs of nodes upper nodes,
each with the bits that all its members share. The search goes down pairs of
nodes and drops a pair as soon as the shared bits alone differ in too many places.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.llm.common import connected_components, stored

SEED = 42
FAN = 8
# Fingerprints of one key that are compared in one task; the parts of a larger key are compared pair by pair.
KEY_PART = 1 << 20
# Node pairs that are opened at a time.
OPENED = 1 << 16

_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")


def fingerprint(text: str | None, shingle: int) -> int:
    """The unsigned 64-bit fingerprint of one text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    last = max(1, len(words) - shingle + 1)
    join, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(join(words[i : i + shingle]), SEED) for i in range(last)), np.uint64, last)
    cells = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    votes = np.bincount(cells.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int.from_bytes(np.packbits(votes.ravel() * 2 > last, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint as a signed long) of every row's whole text; null texts count as empty."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle) for x in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(of_batches, f"doc_id {kind}, fingerprint long")


def _keys(fingerprint_column: str, distance: int) -> Column:
    """Keys of which two fingerprints within ``distance`` bits share at least one."""
    n = distance + 2
    ends = [64 * i // n for i in range(n + 1)]
    blocks = [
        F.shiftrightunsigned(fingerprint_column, a).bitwiseAND(F.lit((1 << (b - a)) - 1))
        for a, b in zip(ends, ends[1:], strict=False)
    ]
    width = max(b - a for a, b in zip(ends, ends[1:], strict=False))
    pairs = combinations(range(n), 2)
    return F.array(*(
        F.lit(k << 2 * width).bitwiseOR(F.shiftleft(blocks[i], width)).bitwiseOR(blocks[j])
        for k, (i, j) in enumerate(pairs)
    ))


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each unsigned 64-bit pattern in Gray order, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def hook(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of a[i] and b[i]; ``root`` points every member to its group's smallest index."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def linked(keys: np.ndarray, codes: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the ``codes`` of equal key within ``distance`` bits into their groups.

    Returns the linked codes and, for each, its group's representative.
    """
    order = np.lexsort((gray_rank(codes), keys))
    keys, codes = keys[order], codes[order]
    root = np.arange(len(codes))
    n_keys = np.count_nonzero(keys[1:] != keys[:-1]) + 1
    # Each level: start and end of the nodes below, bits set in all members, bits set in any, key.
    levels = [(None, None, codes, codes, keys)]
    while len(levels[-1][4]) > n_keys:
        _, _, every, some, key = levels[-1]
        new_key = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        place = np.arange(len(key)) - np.repeat(new_key, np.diff(np.r_[new_key, len(key)]))
        start = np.flatnonzero(place % FAN == 0)
        levels.append((start, np.r_[start[1:], len(key)], np.bitwise_and.reduceat(every, start),
                       np.bitwise_or.reduceat(some, start), key[start]))
    firsts = [np.arange(len(codes))]
    for start, *_ in levels[1:]:
        firsts.append(firsts[-1][start])

    top = np.arange(len(levels[-1][4]))
    todo = [(len(levels) - 1, top, top)]
    while todo:
        level, p, q = todo.pop()
        if len(p) > OPENED:
            todo += [(level, p[i : i + OPENED], q[i : i + OPENED]) for i in range(0, len(p), OPENED)]
            continue
        _, _, every, some, _ = levels[level]
        apart = np.bitwise_count((every[p] & ~some[q]) | (every[q] & ~some[p]))
        near = apart <= distance
        p, q = p[near], q[near]
        # Where all members' bits together vary in few places, all of them are linked.
        alike = np.bitwise_count((some[p] | some[q]) & ~(every[p] & every[q])) <= distance
        first = firsts[level]
        node = np.unique(np.r_[p[alike], q[alike]])
        size = np.r_[first[1:], len(codes)][node] - first[node]
        members = np.repeat(first[node] - np.cumsum(size) + size, size) + np.arange(size.sum())
        hook(root, members, np.repeat(first[node], size))
        hook(root, first[p[alike]], first[q[alike]])
        if level:
            p, q = p[~alike], q[~alike]
            start, end, *_ = levels[level]
            i = (start[p][:, None] + np.arange(FAN))[:, :, None]
            j = (start[q][:, None] + np.arange(FAN))[:, None, :]
            keep = (i < end[p][:, None, None]) & (j < end[q][:, None, None]) & (i <= j)
            i, j = np.broadcast_arrays(i, j)
            if keep.any():
                todo.append((level - 1, i[keep], j[keep]))
    moved = root != np.arange(len(root))
    return codes[moved], codes[root[moved]]


def links(codes: DataFrame, distance: int, key_part: int = KEY_PART) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column fingerprint) that join all within ``distance`` bits."""
    keyed = codes.select("fingerprint", F.explode(_keys("fingerprint", distance)).alias("key"))
    large = keyed.groupBy(F.col("key").alias("k")).count().where(F.col("count") > key_part).select(
        "k", F.ceil(F.col("count") / key_part).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    part = F.pmod(F.xxhash64("fingerprint"), parts).cast("int")
    met = F.transform(F.sequence(F.lit(0), parts - 1), lambda t: F.struct(F.least(t, part).alias("s"), F.greatest(t, part).alias("t")))
    dealt = keyed.join(large, F.col("key") == F.col("k"), "left").select("fingerprint", "key", F.explode(met).alias("cell"))
    dealt = dealt.select("fingerprint", F.xxhash64("key", "cell.s", "cell.t").alias("cell"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            cells, found = batch["cell"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
            cut = int(np.searchsorted(cells, cells[-1])) if len(cells) else 0
            if cut or (held and len(cells) and held[-1][0][-1] != cells[0]):
                held.append((cells[:cut], found[:cut]))
                yield from _link_batches(held, distance)
                held = []
            held.append((cells[cut:], found[cut:]))
        yield from _link_batches(held, distance)

    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(search, "a long, b long").distinct()


def _link_batches(held: list[tuple[np.ndarray, np.ndarray]], distance: int) -> Iterator[pa.RecordBatch]:
    if held:
        a, b = linked(np.concatenate([x for x, _ in held]), np.concatenate([x for _, x in held]), distance)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that chains of fingerprints within
    ``distance`` bits reach. Texts without words, null ones included, share
    fingerprint 0 and are linked like any other. Repeated rows each return;
    other columns are ignored; a table without rows gives none.
    """
    marked = stored(fingerprints(docs, shingle), "fingerprints")
    codes = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(links(codes, distance))
    codes = codes.join(groups, codes.fingerprint == groups.node, "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    lowest = codes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    codes = codes.join(lowest, "component").select("fingerprint", "component_id")
    return marked.join(codes, "fingerprint").select("doc_id", "fingerprint", "component_id")
