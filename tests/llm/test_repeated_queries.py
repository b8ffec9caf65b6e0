"""Nearest vectors when queries or candidates are repeated.  The vectors are made up."""

from __future__ import annotations

import numpy as np

from encore.llm import knn_join


def test_repeated_query_rows(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(60)]
    rows += [rows[0], rows[0], rows[7], (50, rng.normal(size=8).tolist()), (61, None), (62, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = [(i, np.floor(256 * np.array(x)).astype(int)) for i, x in rows if x and np.isfinite(x).all()]
    expected = []
    for i, x in {(i, tuple(x)) for i, x in whole if i in (0, 50)}:
        best = sorted((-int(np.dot(x, y)), j) for j, y in whole if j != i)[:5]
        expected += [(i, rank + 1, j, -minus) for rank, (minus, j) in enumerate(best)]
    found = knn_join.nearest_by_product(vectors.where("vec_id in (0, 50)"), vectors)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert knn_join.nearest_by_product(vectors.limit(0), vectors.limit(0)).count() == 0
