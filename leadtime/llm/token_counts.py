"""Token counts of whole texts without their token ids.

A tokenizer that drops white space splits each word by itself, so a text's
tokens are the sum over its words. Each distinct word is split into pieces once
and the count joined to the word frequencies of the documents that hold it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CONTEXT_TOKENS = 2048

# Documents whose new words are split together, and the distinct words whose counts a task keeps.
BLOCK_DOCS = 500
KEPT_WORDS = 600_000


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def count_pieces(words: list[str], tokenizer: Tokenizer) -> list[int]:
    """Number of pieces of each word, from one call that splits them side by side."""
    split = tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
    return np.bincount(np.array(split.word_ids, np.int64), minlength=len(words)).tolist()


def token_counts(docs: DataFrame, tokenizer: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of every row's whole text.

    ``tokenizer`` is the JSON file of one that drops white space. Its special
    strings inside a text count as its library counts them. Null texts count as
    empty; repeated rows each return; other columns are ignored; no rows give none.
    """

    def of_texts(texts: Iterator[str], known: dict[str, int]) -> Iterator[tuple[int, int]]:
        split = _tokenizer(tokenizer)
        while block := list(islice(texts, BLOCK_DOCS)):
            frequencies = [Counter(text.replace("\n", " ").split(" ")) for text in block]
            if len(known) > KEPT_WORDS:
                known.clear()
            new = list(set(chain.from_iterable(frequencies)).difference(known))
            known.update(zip(new, count_pieces(new, split), strict=True))
            for text, words in zip(block, frequencies, strict=True):
                yield len(text.encode("utf-8")), sum(known[w] * n for w, n in words.items())

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for batch in batches:
            found = np.array(list(of_texts((x.as_py() or "" for x in batch["text"]), known)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found[:, 0]), pa.array(found[:, 1])],
                                             ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string"))
    counted = texts.mapInArrow(of_batches, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
