"""Whitened coordinates against numpy."""

from __future__ import annotations

import numpy as np
import pytest

from leadtime.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, row string"


def test_coordinates_equal_numpys(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK", 7)  # several blocks of rows and of columns
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(200, 9)) @ rng.normal(size=(9, 9))).astype(np.float32)
    vectors[50:90] = vectors[3]  # a third of the made-up rows are copies
    rows = [(i, v.tolist(), "x", "r") for i, v in enumerate(vectors)]
    odd = [(900, None, "", ""), (901, [1.0, None, *[0.0] * 7], "", ""), (902, [float("nan"), *[0.0] * 8], "", ""),
           (903, [float("-inf"), *[0.0] * 8], "", ""), (7, rows[7][1], "again", "")]
    found = whitening.whitened(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    assert len(found) == 201 * 4

    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    centred = fitted - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    for r in found:
        k = -r["component"]
        i = r["vec_id"]
        assert (r["n"], r["deviation"]) == (n, int(((n * x[i] - total) ** 2).sum()))
        assert abs(r["whitened"]) == pytest.approx(abs((x[i] - total / n) @ axes[:, k]) / values[k] ** 0.5, abs=1e-9)
        assert r["explained"] == pytest.approx(values[k] / values.sum())
        assert r["identity_error"] < 1e-9


def test_tables_without_any_variance(spark):
    for rows in ([], [(1, None, "", "")], [(1, [], "", "")], [(i, [1.0, 2.0], "", "") for i in range(5)]):
        assert whitening.whitened(spark.createDataFrame(rows, SCHEMA)).count() == 0
    # Two made-up vectors of different length: the missing entry counts as zero, and one direction has variance.
    found = whitening.whitened(spark.createDataFrame([(1, [1.0], "", ""), (2, [1.0, 2.0], "", "")], SCHEMA)).collect()
    assert sorted((r["vec_id"], r["component"], r["n"], round(abs(r["whitened"]), 9)) for r in found) == [(1, 1, 2, 1.0), (2, 1, 2, 1.0)]
