"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it kept. All but the last return
documents; the last returns the pieces that fill the sequences. Null texts
count as empty, rows that repeat are near-duplicates of each other, and an
empty table goes through all stages and gives no pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm import line_windows, mixing, packing, simhash, toxicity
from leadtime.llm.common import content_key, stored
from leadtime.llm.queries import tokenizer_path
from leadtime.sources.tables import table

TOXIC = 0.5
SHINGLE_WORDS = 4
DIFFERING_BITS = 4


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model fitted to the folder's labels doesn't find toxic; all of them without such labels."""
    model = toxicity.fitted(docs, table(spark, folder, "labels"))
    return toxicity.scored(docs, model).where(F.col("score") < TOXIC).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that occurred before; those made of nothing else go."""
    found = line_windows.without_repeats(docs)
    return found.where("n_removed = 0 or length(trim(text)) > 0").withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """(row, doc): each row as a struct, under a key of its whole content."""
    return docs.select(content_key(docs).alias("row"), F.struct("*").alias("doc"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    rows = _keyed(docs)
    # Copies become one row before the join, so that no task of it holds them all.
    distinct = rows.groupBy("row").agg(F.first("doc").alias("doc"))
    groups = simhash.near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), SHINGLE_WORDS, DIFFERING_BITS)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("row")).distinct()
    return distinct.join(first, "row").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix of sources takes its first word; those without words stay once."""
    rows = _keyed(docs)
    mix, sizes = mixing.mixed(rows.select("row", "doc.doc_id", "doc.source", "doc.text"))
    copies = mix.where("first_word = 0").select("row").union(sizes.where("size = 0").select("row")).groupBy("row").count()
    # Rows of the same content share a key, and their copies are counted together.
    found = rows.groupBy("row").agg(F.first("doc").alias("doc")).join(copies, "row")
    return found.select("doc", F.explode(F.sequence(F.lit(1), F.col("count").cast("int")))).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of all documents that fill token sequences of equal length."""
    return packing.packed(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mix sources", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each one's result stored for the next."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
