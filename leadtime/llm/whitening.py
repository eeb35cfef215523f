"""Whitening of embeddings: coordinates without correlation, each of variance 1.

Vectors are rounded to whole steps, so sums over them are exact. The rows,
centred, form a matrix in distributed blocks. The transpose times the matrix is
the scatter of the vectors, small enough to be taken apart on the driver, and
the matrix times the whitening matrix holds the new coordinates. Copies of a
vector count once in everything that is fitted.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from leadtime.llm.common import stored

STEPS = 256
COMPONENTS = 4
BLOCK = 1024
# Eigenvalues below this share of the trace are rounding errors of a direction without variance.
FLAT = 1e-12


def rounded(embeddings: DataFrame, steps: int = STEPS) -> DataFrame:
    """(vec_id, x) of the rows with whole, finite vectors: each entry in steps of 1 / ``steps``, rounded down."""
    entries = F.col("embedding").cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return embeddings.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform(entries, lambda c: F.floor(c * steps).cast("long")).alias("x"))


def numbered_rows(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` stored with ``row``: 0, 1, 2 and so on without gaps."""
    part = F.shiftright("id", 33)  # the id holds the task in its upper bits and the place in the task below
    marked = stored(rows.withColumn("id", F.monotonically_increasing_id()), name)
    sizes = marked.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each task
    starts = sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("begin"))
    place = F.col("id").bitwiseAND(F.lit((1 << 33) - 1))
    return marked.join(starts, part == F.col("part")).withColumn("row", F.col("begin") + place).drop("id", "part", "begin")


def _as_blocks(rows: DataFrame, vector: Column, n_rows: int, n_columns: int) -> BlockMatrix:
    """The matrix whose row number ``row`` is ``vector``; rows that are missing are zero."""
    indexed = rows.select(F.col("row").alias("index"), array_to_vector(vector).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(indexed, "vector"), n_rows, n_columns)
    return matrix.toBlockMatrix(BLOCK, BLOCK)


def _scatter(matrix: BlockMatrix, parts: int) -> np.ndarray:
    """The transpose of ``matrix`` times ``matrix``.

    The product is one small block or few, which one task would sum from all
    rows. Cutting the inner dimension into ``parts`` spreads the sum; only the
    JVM's method takes that number.
    """
    turned = matrix.transpose()._java_matrix_wrapper
    product = turned.call("multiply", matrix._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, BLOCK, BLOCK).toLocalMatrix().toArray()


def _local_blocks(matrix: np.ndarray, like: DataFrame) -> BlockMatrix:
    """A small local matrix as blocks."""
    cuts = range(0, len(matrix), BLOCK)
    blocks = [((i // BLOCK, 0), Matrices.dense(len(part), part.shape[1], part.ravel("F")))
              for i in cuts for part in [matrix[i : i + BLOCK]]]
    return BlockMatrix(like.sparkSession.sparkContext.parallelize(blocks, 1), BLOCK, BLOCK, *matrix.shape)


def whitened(embeddings: DataFrame, components: int = COMPONENTS, steps: int = STEPS) -> DataFrame:
    """Coordinates of every row of ``embeddings`` (vec_id, embedding) along the strongest components.

    Columns: vec_id, component (from 1), n (distinct vectors fitted), deviation
    (sum over the dimensions of (n * x - S)^2, S being the fitted vectors' sum;
    null beyond a long), whitened, explained (the component's share of the
    variance), identity_error (largest absolute difference between the
    coordinates' covariance and the identity).

    Rows without a vector, or with a null, infinite or NaN entry, are left out.
    Shorter vectors count as filled up with zeros. Repeated rows each return;
    other columns are ignored. Directions without any variance are no
    components, so a table without rows, or of copies of one vector, gives none.
    """
    spark = embeddings.sparkSession
    rows = rounded(embeddings, steps)
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    filled = F.transform(F.sequence(F.lit(0), F.lit(max(width, 1) - 1)), lambda i: F.coalesce(F.get("x", i), F.lit(0)))
    rows = numbered_rows(rows.withColumn("x", filled), "vectors")
    # The first row of each vector stands for all its copies.
    first = stored(rows.groupBy("x").agg(F.min("row").alias("row")), "distinct-vectors")
    sums = dict(first.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col")).collect())  # one row for each dimension
    n, n_rows = first.count(), rows.count()
    if n < 2 or not width:
        kind = rows.schema["vec_id"].dataType.simpleString()
        return spark.createDataFrame([], f"vec_id {kind}, component int, n long, deviation long, "
                                         "whitened double, explained double, identity_error double")
    total = F.lit([sums[i] for i in range(width)]).cast("array<long>")
    centred = F.zip_with("x", total, lambda x, s: x - s / F.lit(float(n)))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    covariance = _scatter(_as_blocks(first, centred, n_rows, width), parts) / n
    values, vectors = np.linalg.eigh(covariance)
    trace = float(np.trace(covariance))
    chosen = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > FLAT * trace]
    projected = _as_blocks(rows, centred, n_rows, width).multiply(
        _local_blocks(vectors[:, chosen] / np.sqrt(values[chosen]), rows))
    along = projected.toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    along = stored(spark.createDataFrame(along, "row long, along array<double>"), "whitened-vectors")

    fitted = along.join(first.select("row"), "row")
    pairs = [(i, j) for i in range(len(chosen)) for j in range(i + 1)]
    spread = fitted.agg(*(F.covar_pop(F.col("along")[i], F.col("along")[j]) for i, j in pairs)).first()
    error = max(abs(c - (i == j)) for (i, j), c in zip(pairs, spread, strict=True))

    apart = F.zip_with("x", total, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n)), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda done, d: F.try_add(done, F.try_multiply(d, d)))
    explained = F.lit([float(values[i] / trace) for i in chosen])
    result = rows.select("row", "vec_id", deviation.alias("deviation")).join(along, "row")
    return result.select("vec_id", "deviation", F.posexplode("along").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, "place").alias("explained"), F.lit(float(error)).alias("identity_error"))
