"""Packing of documents into fixed-length token sequences along a space-filling curve.

Every document's token counts, hashed into buckets, are projected to a few
dimensions. The Hilbert curve through that space gives each document a key, so
a range sort by key puts similar documents next to each other. Sequences are
then filled along the curve without gaps.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from leadtime.llm.common import record_batches, stored

SEQUENCE_TOKENS = 2048
END_ID = 1

BUCKETS = 4096
DIMENSIONS = 3
BITS = 16
# Pieces and their tokens leave a task in batches of this many.
PIECES = 1000

# How a byte-level tokenizer splits text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _alphabet() -> dict[str, int]:
    """Characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, others from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@lru_cache(maxsize=1)
def byte_encoder(path: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer stored as JSON in ``path``, in the form of a faster library."""
    with open(path, encoding="utf-8") as f:
        stored_as = json.load(f)
    special = {t["content"]: t["id"] for t in stored_as["added_tokens"]}
    byte = _alphabet()
    ranks = {bytes(byte[c] for c in k): v for k, v in stored_as["model"]["vocab"].items() if k not in special}
    return tiktoken.Encoding(path, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, encoder: tiktoken.Encoding) -> np.ndarray:
    """Ids of a whole text; the tokenizer's special strings inside it give their own ids."""
    return np.array(encoder.encode(text, allowed_special="all"), "<u4")


@lru_cache(maxsize=1)
def _projection() -> np.ndarray:
    return np.random.default_rng(0).standard_normal((BUCKETS, DIMENSIONS))


def place(ids: np.ndarray) -> np.ndarray:
    """Grid cell of a document: its damped hashed token counts, scaled to length 1 and projected."""
    hashed = (ids.astype(np.uint32) * np.uint32(2654435761)) >> np.uint32(20)
    counts = np.log1p(np.bincount(hashed, minlength=BUCKETS))
    at = counts @ _projection() / max(np.linalg.norm(counts), 1e-9)
    return np.clip((at + 4) / 8 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def hilbert_key(cells: np.ndarray) -> np.ndarray:
    """Distance along the Hilbert curve of each row of grid cells (Skilling's transform)."""
    x = cells.T.copy()
    bit = 1 << (BITS - 1)
    while bit > 1:
        low = bit - 1
        for i in range(len(x)):
            flip = (x[i] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap if i else 0
        bit >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    bit = 1 << (BITS - 1)
    while bit > 1:
        turn ^= np.where((x[-1] & bit) != 0, bit - 1, 0)
        bit >>= 1
    x ^= turn
    key = np.zeros_like(x[0])
    for b in range(BITS - 1, -1, -1):
        for i in range(len(x)):
            key = (key << 1) | ((x[i] >> b) & 1)
    return key


def tokenized(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """(doc_id, ids, curve) per row: token ids with the closing id, as bytes, and the Hilbert key.

    Ids take two bytes each where the vocabulary allows it, else four.
    """
    width = id_width(tokenizer)

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_encoder(tokenizer)
        for batch in batches:
            ids, cells = [], []
            for text in batch["text"]:
                found = np.append(token_ids(text.as_py() or "", encoder), np.uint32(end_id))
                ids.append(found.astype(f"<u{width}").tobytes())
                cells.append(place(found))
            curve = hilbert_key(np.array(cells, np.int64).reshape(-1, DIMENSIONS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.binary()), pa.array(curve)],
                                             ["doc_id", "ids", "curve"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string"))
    return texts.mapInArrow(of_batches, f"doc_id {kind}, ids binary, curve long")


def id_width(tokenizer: str) -> int:
    return 2 if byte_encoder(tokenizer).n_vocab <= 1 << 16 else 4


def packed(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` tokens in curve order.

    Returns per piece: doc_id, start (tokens of its document before it), length,
    ids (binary, four bytes each, little-endian), doc_tokens, sequence_id and
    offset in the sequence. Sequences are full but for the last of each task.
    Null texts count as empty and hold only ``end_id``; repeated rows are
    packed each; other columns are ignored; no rows give no pieces.
    """
    width = id_width(tokenizer)
    kind = docs.schema["doc_id"].dataType
    schema = pa.schema([("doc_id", to_arrow_type(kind)), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()),
                        ("offset", pa.int64())])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        sequence, offset = TaskContext.get().partitionId() << 40, 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"], strict=True):
                tokens = np.frombuffer(ids.as_py(), f"<u{width}")
                start = 0
                while start < len(tokens):
                    piece = tokens[start : start + length - offset]
                    yield doc_id, start, len(piece), piece.astype("<u4").tobytes(), len(tokens), sequence, offset
                    start += len(piece)
                    offset += len(piece)
                    if offset == length:
                        sequence, offset = sequence + 1, 0

    along = stored(tokenized(docs, tokenizer, end_id), "tokenized")
    along = along.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id")
    return along.mapInArrow(
        lambda batches: record_batches(pieces(batches), schema, PIECES),
        f"doc_id {kind.simpleString()}, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long",
    )
