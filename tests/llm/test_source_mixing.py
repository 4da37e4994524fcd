import math
from collections import Counter

from pyspark.sql import functions as F

from payout_analytics.llm.source_mixing import SEED, mix_sources, repetition_rates
from tests.llm.rows import ODD_TEXTS, documents


def test_sources_get_their_shares(spark):
    sources = ["big"] * 6000 + ["small"] * 500 + [None] * 500 + ["tiny"] * 10 + ["gone"] * 20
    given = documents(spark, ["ten chars."] * len(sources), sources=sources)
    weights = spark.createDataFrame([("big", 1.0), ("small", 1.0), (None, 1.0), ("tiny", 1.0), ("absent", 5.0)], "source string, weight double")
    rates = {r.source: r.rate for r in repetition_rates(given, weights).collect()}
    assert math.isclose(rates["tiny"], 7030 / 4 / 10) and rates["gone"] == 0
    counts = Counter(r.source for r in mix_sources(given, repetition_rates(given, weights)).select("source").collect())
    assert set(counts) == {"big", "small", None, "tiny"}
    for source, count in counts.items():
        assert abs(count - 7030 / 4) < 5 * math.sqrt(7030 / 4), source


def test_copies_follow_the_poisson_distribution(spark):
    given = documents(spark, ["same"] * 20_000)
    rates = spark.createDataFrame([("web", 1.5)], "source string, rate double")
    copies = Counter(Counter(r.doc_id for r in mix_sources(given, rates).select("doc_id").collect()).values())
    copies[0] = 20_000 - sum(copies.values())
    for n in range(6):
        expected = 20_000 * math.exp(-1.5) * 1.5**n / math.factorial(n)
        assert abs(copies[n] - expected) < 5 * math.sqrt(expected)


def test_each_document_comes_as_often_as_its_hash_says(spark):
    means = {"a": 0.3, "b": 2.5, "c": 40.0, "d": 0.0}
    sources = [chosen for n in range(60) for chosen in means]
    given = documents(spark, [f"text {n}" for n in range(len(sources))], sources=sources)
    key = F.xxhash64(F.lit(SEED), "doc_id", "text")
    hashes = given.select("doc_id", "source", F.transform(F.sequence(F.lit(1), F.lit(3)), lambda part: F.xxhash64(key, part)).alias("parts")).collect()
    found = Counter(r.doc_id for r in mix_sources(given, spark.createDataFrame([*means.items()], "source string, rate double")).collect())
    for row in hashes:
        mean, expected = means[row.source], 0
        parts = max(math.ceil(mean / 16), 1)
        for part in row.parts[:parts]:
            uniform, reached, n = ((part % 2**64) >> 11) / 2**53, math.exp(-mean / parts), 0
            while mean and reached <= uniform:
                n += 1
                reached += math.exp(-mean / parts) * (mean / parts) ** n / math.factorial(n)
            expected += n
        assert found[row.doc_id] == expected, row


def test_order_is_random_and_repeatable(spark):
    given = documents(spark, [f"text {n}" for n in range(2000)])
    rates = spark.createDataFrame([("web", 3.0)], "source string, rate double")
    first, again = ([r.doc_id for r in mix_sources(df, rates).collect()] for df in (given, given.repartition(7)))
    assert first == again and first != sorted(first)
    assert sum(a == b for a, b in zip(first, first[1:], strict=False)) < 30


def test_odd_rows(spark):
    given = documents(spark, [*ODD_TEXTS, "x"], ids=[None] * (len(ODD_TEXTS) + 1), sources=["web"] * len(ODD_TEXTS) + ["web"]).selectExpr("*", "1 as rate", "2 as copies")
    mixed = mix_sources(given, repetition_rates(given))
    assert mixed.schema == given.schema
    assert {r.text for r in mixed.collect()} <= {*ODD_TEXTS, "x"}
    none = documents(spark, [])
    assert mix_sources(none, repetition_rates(none)).count() == 0
    blank = documents(spark, [None, ""])
    assert repetition_rates(blank).first().rate == 1.0
