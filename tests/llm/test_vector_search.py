import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from payout_analytics.llm import vector_search


def plain_top(rows, k):
    """Every query compared with every row."""
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for query_id, query in usable:
        if query_id % 5 == 0:
            clip = lambda score: min(max(score, -(2**63)), 2**63 - 1)
            scores = sorted((-clip(sum(a * b for a, b in zip(query, v, strict=False))), i) for i, v in usable if i != query_id)[:k]
            result += [(query_id, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return sorted(result)


@pytest.mark.parametrize("size", [3, 700])
def test_equals_comparison_with_every_row(spark, monkeypatch, size):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 64)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 16)
    random = np.random.default_rng(size)
    vectors = (random.normal(0, 1, (size, 50)) * np.linspace(2, 0.01, 50)).round(3).tolist()
    vectors[size // 2 :: 7] = [vectors[0]] * len(vectors[size // 2 :: 7])  # ties
    rows = list(enumerate(vectors)) + [(5000, None), (5005, [1.0, None]), (5010, [float("nan")] * 50), (5015, [float("inf")] * 50), (5020, []), (5025, [1.0, 2.0]), (5030, [0.0] * 50)]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3), F.col("vec_id") % 5 == 0, 5)
    assert sorted(tuple(r) for r in found.collect()) == plain_top(rows, 5)


def test_large_components_and_several_groups_of_queries(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "GROUP_BYTES", 2000)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 3)
    random = np.random.default_rng(8)
    vectors = random.normal(0, 1, (200, 20)).round(3).tolist()
    vectors[10][3], vectors[11][3], vectors[12][0], vectors[13][5], vectors[15][3] = 1e12, -1e12, 1e300, 12345678.25, 3e9
    rows = list(enumerate(vectors))
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3), F.col("vec_id") % 5 == 0, 5)
    # 1e300 is cut to 1e150, which is beyond a long all the same.
    assert sorted(tuple(r) for r in found.collect()) == plain_top(rows, 5)


def test_repeated_queries_are_asked_once_and_repeated_candidates_found_each_time(spark):
    rows = [(0, [1.0]), (0, [1.0]), (0, [-1.0]), (1, [3.0]), (1, [3.0]), (2, [2.0])]
    found = vector_search.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") == 0, 3)
    assert sorted(tuple(r) for r in found.collect()) == [(0, 1, 1, 196608), (0, 2, 1, 196608), (0, 3, 2, 131072)]


def test_empty_table(spark):
    assert vector_search.top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
