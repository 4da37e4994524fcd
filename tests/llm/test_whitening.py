import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from payout_analytics.llm.whitening import principal_components, whitened_vectors

SCHEMA = "vec_id long, embedding array<double>, n string, component int"


def whitened(spark, rows, **kwargs):
    """The given vectors in several partitions, beside columns named like results."""
    return whitened_vectors(spark.createDataFrame([(i, v, "x", 7) for i, v in rows], SCHEMA).repartition(3), **kwargs).collect()


def shared(size):
    random = np.random.default_rng(size)
    return random.normal(size=(size, size + 3)) * np.linspace(0.1, 4, size + 3)


@pytest.mark.parametrize("factor", [
    shared(40), shared(3), np.array([[2.0]]), np.array([[2.0, 1], [1, 3]]), shared(30)[:, :4], np.diag([3.0, 3, 3, 2, 2, 1, 1, 1, 1, 0]), np.kron(np.eye(6), shared(5)), np.ones((20, 20)),
])
def test_components_equal_the_library_s(factor):
    matrix = factor @ factor.T
    directions, values = principal_components(matrix, 8)
    expected = np.linalg.eigh(matrix)[0][::-1][:8]
    expected = expected[expected > 1e-12 * expected[0]]
    np.testing.assert_allclose(values, expected, rtol=1e-12)
    np.testing.assert_allclose(directions @ directions.T, np.eye(len(values)), atol=1e-13)
    np.testing.assert_allclose(matrix @ directions.T, directions.T * values, atol=1e-13 * len(matrix) * expected[0])


def test_nothing_varies():
    assert principal_components(np.zeros((4, 4)), 8)[0].shape == (0, 4)


def test_whitened_vectors_equal_a_plain_version(spark):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(300, 12)) @ random.normal(size=(12, 12)) + 50).tolist()
    vectors[200:] = [vectors[0]] * 100  # repeated vectors count each time
    odd = [(900, None), (901, [1.0, None] * 6), (902, [math.nan] * 12), (903, [math.inf] * 12), (904, [1e300] * 12)]
    rows = [*enumerate(vectors), (7, vectors[9]), (None, [1.0, 2.0]), (905, [])]
    found = whitened(spark, rows + odd, components=5)
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v + [0.0] * (12 - len(v))] for _, v in rows], dtype=object)
    n, sums = len(x), x.sum(axis=0)
    exact = n * x - sums
    centred = (exact / n).astype(float)
    covariance = centred.T @ centred / n
    values, directions = (part[..., ::-1] for part in np.linalg.eigh(covariance))
    assert len(found) == 5 * n and {r.n for r in found} == {n}
    assert sorted((str(r.vec_id), r.deviation) for r in found if r.component == 1) == sorted((str(i), int(d)) for (i, _), d in zip(rows, (exact**2).sum(axis=1), strict=True))
    for at in range(5):
        own = {r.deviation: r for r in found if r.component == at + 1}
        plain = centred @ directions[:, at] / math.sqrt(values[at])
        given = np.array([own[int(d)].whitened for d in (exact**2).sum(axis=1)])
        np.testing.assert_allclose(given * np.sign(given @ plain), plain, atol=1e-9)
        np.testing.assert_allclose(found[at].explained, values[found[at].component - 1] / np.trace(covariance), rtol=1e-9)
    assert found[0].identity_error < 1e-9 and len({r.identity_error for r in found}) == 1


def test_deviations_beyond_a_long_are_null_and_sums_stay_exact(spark):
    found = whitened(spark, [(n, [1e12 * (n % 2), 1.0]) for n in range(5000)])
    assert len(found) == 5000 and {r.deviation for r in found} == {None}
    assert found[0].identity_error < 1e-9 and sorted({round(r.whitened, 9) for r in found}) == [-1.0, 1.0]


def test_tables_without_variance_give_no_rows(spark):
    assert whitened(spark, []) == whitened(spark, [(1, None)]) == whitened(spark, [(1, [0.5, 2.0])]) == whitened(spark, [(n, [1.0]) for n in range(9)]) == []


def test_single_precision(spark):
    given = spark.range(50).select(F.col("id").alias("vec_id"), F.array(F.sin("id").cast("float"), F.cos("id").cast("float")).alias("embedding"))
    assert whitened_vectors(given).count() == 100
