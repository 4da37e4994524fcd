import random

import numpy as np

from payout_analytics.llm import quality
from tests.llm.rows import ODD_TEXTS, documents, made_up_text


def labelled(count, first=0):
    """Prose from good sources and text with odd marks from others, where one source in ten misleads."""
    texts, labels, sources = [], [], []
    for n in range(first, first + count):
        good, chosen = n % 2, random.Random(n)
        words = made_up_text(n, 20 + n % 90).split()
        texts.append(" ".join(words) if good else " ".join(w + chosen.choice(["%%", "##", "&&"]) for w in words))
        labels.append(good)
        sources.append(f"{'good' if good != (chosen.random() < 0.1) else 'bad'}{n % 3}")
    return texts, labels, sources


def test_few_labels_suffice_for_held_out_texts(spark):
    texts, labels, sources = labelled(400)
    table = spark.createDataFrame([*enumerate(labels[:40]), (None, 1), (41, None)], "doc_id long, quality int")
    model = quality.fit(documents(spark, texts, sources=sources), table)
    held_out, expected, sources = labelled(200, first=5000)
    rows = quality.quality_scores(documents(spark, held_out, sources=sources), model).collect()
    assert sum(r.good == bool(expected[r.doc_id]) for r in rows) > 190


def test_scores_are_calibrated_though_one_view_knows_nothing():
    random = np.random.default_rng(7)
    labels = (random.random(3000) < 0.3).astype(np.int64)
    text, metadata = random.normal(0, 1, (3000, quality.TEXT_WIDTH)), random.normal(0, 1, (3000, quality.METADATA_WIDTH))
    text[:, 0] += 1.5 * labels
    model = quality.co_train((text[:2000], metadata[:2000]), labels[:2000], lambda view, weights, taken: {})
    scores = model.score(text[2000:], metadata[2000:])[2]
    for low in np.arange(0, 1, 0.2):
        own = (scores >= low) & (scores < low + 0.2)
        assert abs(scores[own].mean() - labels[2000:][own].mean()) < 0.1, low


def test_contradicting_labels_give_the_same_model_each_time(spark):
    texts, labels, sources = labelled(60)
    given, rows = documents(spark, texts, sources=sources), [*enumerate(labels), (3, 1 - labels[3]), (4, 1 - labels[4])]
    one, other = (quality.fit(given, spark.createDataFrame(order, "doc_id long, quality int").repartition(3)) for order in (rows, rows[::-1]))
    assert np.allclose(one.text, other.text) and np.allclose(one.both, other.both)


def test_odd_rows_and_missing_labels(spark):
    given = documents(spark, ODD_TEXTS, ids=[None] * len(ODD_TEXTS), sources=[None] * len(ODD_TEXTS))
    model = quality.fit(given, spark.createDataFrame([], "doc_id long, quality int"))
    rows = quality.quality_scores(given, model).collect()
    assert len(rows) == len(ODD_TEXTS) and all(abs(r.score - 0.5) < 1e-6 for r in rows)


def test_the_surest_of_all_unlabelled_documents_are_found(spark):
    random_rows = np.random.default_rng(0).normal(0, 1, (9000, quality.TEXT_WIDTH + quality.METADATA_WIDTH)).astype("<f4")
    weights = np.zeros(quality.METADATA_WIDTH + 1)
    weights[0] = 3
    odds = 3 * random_rows[:, quality.TEXT_WIDTH]
    order = np.argsort(odds)
    packed = [row.tobytes() for row in random_rows]
    copies = [packed[order[-1]]] * 500  # they must not crowd out others
    table = spark.createDataFrame([(bytearray(row),) for row in packed + copies], "views binary").repartition(6)
    found = quality.surest(table, 1, weights, {packed[order[0]]}, count=50)
    assert found == {packed[n]: 0 for n in order[1:51]} | {packed[n]: 1 for n in order[-50:]}
