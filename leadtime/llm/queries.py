"""Jobs that apply the corpus operators to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.llm import (
    fill_middle,
    licenses,
    line_windows,
    mixing,
    packing,
    private_data,
    quality,
    simhash,
    syncmers,
    token_counts,
    toxicity,
    url_filter,
    whitening,
)
from leadtime.sources.tables import table


def tokenizer_path(name: str) -> str:
    """A tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the packed documents, with a checksum in place of its ids."""
    pieces = packing.packed(table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _count(kind: str) -> Column:
    return F.size(F.filter("written", lambda span: span.startswith(kind + ":"))).cast("long").alias(f"n_{kind}")


def _listed(spans: Column) -> Column:
    return F.array_join(spans, ",")


def private_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the plainly written, and all spans."""
    found = private_data.private_spans(table(spark, folder, "documents"))
    return found.select("doc_id", *map(_count, private_data.KINDS),
                        F.sha2(_listed(F.col("written")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that it repeats from earlier ones."""
    return line_windows.without_repeats(table(spark, folder, "documents").select("doc_id", "text"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model fitted to the labelled ones."""
    docs = table(spark, folder, "documents")
    return toxicity.toxicity_scores(docs, toxicity.fitted(docs, table(spark, folder, "labels")))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.token_counts(table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The quality ledger of every document, with the verdict of the current policy."""
    rows = quality.ledger(table(spark, folder, "documents"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       quality.rejected("base").alias("base_failed"), (~quality.rejected("v1")).alias("kept"),
                       "n_lines", "n_echo_words", "n_upper", "n_lower", "n_exclaims", "failed")


def quality_rule_costs(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents each rule of the current quality policy rejects, and how many no other rule does."""
    return quality.ablation(quality.ledger(table(spark, folder, "documents")), "v1")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    found = url_filter.url_verdicts(table(spark, folder, "pages"), url_filter.starter_urls(spark))
    return found.select("page_id", "host", "path", "rule", "verdict", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = table(spark, folder, "documents").withColumn("row", F.monotonically_increasing_id())
    mix, sizes = mixing.mixed(docs)
    taken = mix.select("row", F.col("words").alias("taken"))
    every = sizes.select("row", F.struct("doc_id", "size", "source_size", "target").alias("doc"), F.lit(0).alias("taken"))
    summed = every.unionByName(taken, allowMissingColumns=True).groupBy("row").agg(
        F.max("doc").alias("doc"), F.sum("taken").alias("taken"))
    return summed.select("doc.*", "taken")


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The copy's last third is replaced by the beginning of the next document.
    """
    docs = syncmers.fingerprinted(table(spark, folder, "documents"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pairs = syncmers.with_next(docs, ["text", "fingerprint"], parts)
    n = F.length("text")
    cut = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - cut), F.substring("next_text", F.lit(1), cut))
    pairs = pairs.withColumn("edited", edited).withColumn("edited_fingerprint", syncmers.fingerprint(F.col("edited")))
    pairs = pairs.withColumns({
        "near_edited": syncmers.likeness(F.col("fingerprint"), F.col("edited_fingerprint")),
        "near_next": syncmers.likeness(F.col("fingerprint"), F.col("next_fingerprint")),
    })
    return pairs.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        syncmers.as_text(F.col("fingerprint")).alias("fingerprint"),
        syncmers.as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The whitened coordinates of every embedding."""
    return whitening.whitened(table(spark, folder, "embeddings"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or carries a notice of."""
    found = licenses.license_scan(table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"), F.array_max("places").cast("long").alias("last_word"),
        F.array_join("named", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("named", "noticed")), ",").alias("labels"), "score")


def middles_to_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as an example for filling in its middle, with digests of the example and of the text behind it."""
    found = fill_middle.fill_in_middle(table(spark, folder, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(fill_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
