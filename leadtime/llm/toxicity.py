"""Toxicity scores by a factorization machine over hashed terms.

Beside a weight, every term has a short vector, and the products of two terms'
vectors add to the score. The model so learns that terms count more together,
such as an insult with the mention of a group, which added weights alone miss.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18
# Labelled texts that the model is fitted to, at most; they are picked by a hash of their id.
FITTED_TEXTS = 20_000
FITTED_PARTS = 6
# Chance that a term without bearing on the label enters the model.
FALSE_TERMS = 1e-5
FOLDS = 5
# Letters of a word's beginning, which inflected forms share.
STEM = 5


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that no model is fitted to."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0


def _hashed(texts: DataFrame) -> DataFrame:
    """``texts`` with ``hashed``: which lower-cased words, and which beginnings of words, the text has."""
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+")
    texts = texts.withColumn("words", words).withColumn(
        "terms", F.concat("words", F.transform("words", lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")))))
    return HashingTF(inputCol="terms", outputCol="hashed", numFeatures=FEATURES, binary=True).transform(texts)


def fitted(docs: DataFrame, labels: DataFrame, limit: int = FITTED_TEXTS) -> PipelineModel | None:
    """The model fitted to the texts of ``docs`` whose ``labels`` (doc_id, toxic) are known and not held out.

    None if there is nothing to learn: no labelled texts, labels of one kind
    only, or no term that bears on them.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col("toxic").cast("double").alias("label"))
    known = known.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(True)))
    known = known.orderBy(F.xxhash64("doc_id"), "label").limit(limit)
    # At most ``limit`` pairs of numbers, so they fit in every task.
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(known), "doc_id")
    chosen = UnivariateFeatureSelector(featuresCol="hashed", outputCol="features", labelCol="label", selectionMode="fpr")
    chosen.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(FALSE_TERMS)
    machine = FMClassifier(factorSize=4, maxIter=100, stepSize=0.1, regParam=1e-4, seed=7)
    sample = _hashed(texts).select("hashed", "label").repartition(FITTED_PARTS).persist()
    try:
        if sample.agg(F.count_distinct("label")).first()[0] < 2:
            return None
        terms = chosen.fit(sample)
        return PipelineModel([terms, machine.fit(terms.transform(sample))]) if terms.selectedFeatures else None
    finally:
        sample.unpersist()


def scored(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """(doc, score) for every row of ``docs``: the row as a struct, and how likely its whole text is toxic, 0 to 1.

    Null texts count as empty and get the score of a text without known terms.
    Without a model every score is 0. Repeated rows each return; no rows give none.
    """
    if model is None:
        return docs.select(F.struct("*").alias("doc"), F.lit(0.0).alias("score"))
    texts = docs.select(F.struct("*").alias("doc"), F.col("text").cast("string").alias("text"))
    return model.transform(_hashed(texts)).select("doc", vector_to_array("probability")[1].alias("score"))


def toxicity_scores(docs: DataFrame, model: PipelineModel | None, threshold: float = 0.5) -> DataFrame:
    """(doc_id, held_out, score, predicted) of every row; repeated rows each return, other columns are ignored."""
    return scored(docs.select("doc_id", "text"), model).select(
        "doc.doc_id", F.coalesce(held_out(F.col("doc.doc_id")), F.lit(True)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
