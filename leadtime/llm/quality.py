"""Quality rules for texts, kept in a ledger of measurements and failure bits.

Every rule is evaluated once. A policy is a versioned set of rules, so applying
another policy, or finding what each rule costs, only reads the ledger's bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.llm.common import stored

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echo_words",
            "n_upper", "n_lower", "n_exclaims")

# Each rule's failure, in the order of its bit in the ledger.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "echoed_words": "10 * n_echo_words > 3 * n_words",
    "upper_case": "n_upper > n_lower and n_upper > 20",
    "exclamations": "10 * n_exclaims > 3 * n_words",
    "word_length": "word_chars > 30 * n_words",
}

# Rules that each version of the policy rejects by.
POLICIES = {
    "base": ("few_words", "repeated_windows"),
    "v1": ("few_words", "repeated_windows", "symbols", "repeated_lines", "echoed_words", "upper_case", "exclamations"),
}


def repeated_words(ids: np.ndarray, width: int) -> int:
    """Words in windows of ``width`` words that occur twice or more; ``ids`` number the distinct words."""
    n = len(ids) - width + 1
    if n < 2:
        return 0
    distinct = int(ids.max()) + 1
    code, size = ids[:n], distinct
    for k in range(1, width):
        if size * distinct >= 1 << 63:
            values, code = np.unique(code, return_inverse=True)
            size = len(values)
        code, size = code * distinct + ids[k : n + k], size * distinct
    _, place, count = np.unique(code, return_inverse=True, return_counts=True)
    repeated = count[place] > 1
    covered = np.zeros(len(ids), bool)
    for k in range(width):
        covered[k : n + k] |= repeated
    return int(covered.sum())


def measure(text: str) -> tuple[int, ...]:
    """The ``MEASURES`` of one whole text."""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # bytes: ASCII white space only
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    codes = np.frombuffer(data, np.uint8)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines),
        len(lines) - len(set(lines)),
        repeated_words(ids, WINDOW_WORDS),
        int(np.count_nonzero(ids[1:] == ids[:-1])),
        int(np.count_nonzero(codes - np.uint8(65) < 26)),
        int(np.count_nonzero(codes - np.uint8(97) < 26)),
        text.count("!"),
    )


def ledger(docs: DataFrame) -> DataFrame:
    """doc_id, the measures and ``failed``, a bit for every rule that the row's whole text fails.

    The ledger is stored, so policies and ablations read its rows instead of the texts.

    Null texts count as empty and have no words; repeated rows each return;
    other columns are ignored; no rows give none.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([measure(x.as_py() or "") for x in batch["text"]], np.int64).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, found.T.copy())], ["doc_id", *MEASURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.col("text").cast("string"))
    measured = texts.mapInArrow(of_batches, f"doc_id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    failed = sum((F.expr(rule).cast("long") * (1 << bit) for bit, rule in enumerate(RULES.values())), F.lit(0))
    return stored(measured.withColumn("failed", failed), "quality-ledger")


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def rejected(policy: str) -> Column:
    """True where a ledger row fails any rule of the policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(policy))) != 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """(rule, n_failed, n_only): texts that fail each rule of the policy, and those that no other rule rejects."""
    bits = F.col("failed").bitwiseAND(F.lit(mask(policy)))
    patterns = rows.groupBy(bits.alias("bits")).count()  # at most one row for each set of rules
    rules = F.explode(F.array(*(
        F.struct(F.lit(r).alias("rule"), F.lit(1 << list(RULES).index(r)).cast("long").alias("bit"))
        for r in POLICIES[policy]
    )))
    return patterns.select("bits", "count", rules.alias("r")).groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only"),
    )
