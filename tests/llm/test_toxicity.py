import math
import random
import re
import zlib

import numpy as np

from payout_analytics.llm import toxicity
from tests.llm.rows import ODD_TEXTS, documents, made_up_text

# Made-up insults with made-up endings, so that held-out texts have forms that training never saw.
STEMS = ["grobnik", "flurzel", "snarvok"]


def labelled(count, first=0):
    texts, labels = [], []
    for n in range(first, first + count):
        chosen, words = random.Random(n), made_up_text(n, 30 + n % 200).split()
        toxic = n % 3 == 0
        for _ in range(len(words) // 12 * toxic + toxic):
            words.insert(chosen.randrange(len(words)), chosen.choice(STEMS) + "".join(chosen.choices("aeiou", k=3)))
        texts.append(" ".join(words))
        labels.append(int(toxic))
    return texts, labels


def test_finds_unseen_forms_in_held_out_texts(spark):
    texts, labels = labelled(600)
    table = spark.createDataFrame([(i, t) for i, t in enumerate(labels)], "doc_id long, toxic int")
    model = toxicity.fit(documents(spark, texts), table)
    held_out, expected = labelled(300, first=10_000)
    found = {r.doc_id: r.score for r in toxicity.toxicity_scores(documents(spark, held_out), model).collect()}
    predicted = np.array([found[n] >= toxicity.TOXIC_FROM for n in range(300)])
    assert (predicted == np.array(expected, bool)).mean() > 0.97


def plain_score(text, model):
    """The score by its definition: a mean over words, each the mean of its n-grams and of itself."""
    words = re.split(r"[\W_]+", (text or "").lower())
    words = {word: 1 + math.log(words.count(word)) for word in words if word}
    odds = 0.0
    for word, weight in words.items():
        marked = f"<{word}>"
        grams = [marked[a:b] for a in range(len(marked)) for b in range(a + 3, min(a + 5, len(marked)) + 1)] + [marked]
        odds += weight * sum(float(model.weights[zlib.crc32(gram.encode()) % toxicity.BUCKETS]) for gram in grams) / len(grams)
    return 1 / (1 + math.exp(-odds / (sum(words.values()) + toxicity.EMPTY_WORDS) - model.bias))


def test_scores_equal_their_definition(spark):
    texts, labels = labelled(300)
    model = toxicity.train([toxicity.bag(text) for text in texts], np.array(labels))
    given = [*labelled(60, first=5_000)[0], None, "", "?!", "a", "Ab aB AB_ab", "grobnik " * 3000, "ÉCOLE école snarvok-uio"]
    found = {r.doc_id: r.score for r in toxicity.toxicity_scores(documents(spark, given), model).collect()}
    assert np.allclose([found[n] for n in range(len(given))], [plain_score(text, model) for text in given], atol=1e-6)


def test_pieces_have_each_ngram_of_a_long_run_once():
    run = "".join(chr(0x4E00 + n) for n in range(200))
    marked, found = f"<{run}>", [bucket for piece in toxicity.pieces(run) for bucket in toxicity.subwords(piece)]
    expected = [zlib.crc32(marked[i : i + n].encode()) % toxicity.BUCKETS for n in toxicity.NGRAMS for i in range(len(marked) - n + 1)]
    assert sorted(found) == sorted(expected)


def test_toxic_words_count_wherever_they_stand_in_a_run():
    texts, labels = labelled(600)
    model = toxicity.train([toxicity.bag(text) for text in texts], np.array(labels))
    insults = [f"{stem}{end}" for stem in STEMS for end in ("aei", "oua", "iio", "uea")] * 3
    clean = made_up_text(1, 40).split()
    given = ["_".join(clean + insults), "_".join(clean), "".join(clean + insults), "".join(clean)]
    joined, joined_clean, run, run_clean = toxicity.toxicity(given, toxicity.WordOdds(model), model.bias)
    assert joined >= toxicity.TOXIC_FROM > joined_clean
    assert run >= toxicity.TOXIC_FROM > run_clean


def test_odd_rows_have_scores_and_columns_stay(spark):
    texts, labels = labelled(90)
    given = documents(spark, [*texts, *ODD_TEXTS]).selectExpr("*", "'x' as score")
    table = spark.createDataFrame([*enumerate(labels), (None, 1), (5, None), (5, 0), (99_999, 1)], "doc_id long, toxic int")
    model = toxicity.fit(given, table)
    scores = toxicity.toxicity_scores(given, model).collect()
    assert len(scores) == len(texts) + len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in scores)
    kept = toxicity.remove_toxic(given, model)
    assert kept.schema == given.schema
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in scores if r.score < toxicity.TOXIC_FROM}


def test_without_labels_nothing_is_toxic(spark):
    given = documents(spark, ODD_TEXTS)
    model = toxicity.fit(given, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.remove_toxic(given, model).count() == len(ODD_TEXTS)
    assert toxicity.toxicity_scores(documents(spark, []), model).count() == 0
