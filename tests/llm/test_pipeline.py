"""The whole corpus pipeline over small tables; all texts are made up."""

import os
import tempfile

import pytest

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, made_up_text

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def run(spark, docs, labels=(), benchmark=()):
    folder = tempfile.mkdtemp(prefix="tables-")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*labels], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([*benchmark], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder).orderBy("start").collect()


def test_decisions_take_effect_and_the_mixed_order_is_kept(spark):
    clean, toxic = [made_up_text(n, 80, 4000) for n in range(300)], [made_up_text(1000 + n, 40) + " vile slur" * 15 for n in range(60)]
    item = made_up_text(5000, 30)
    copies, tainted = [made_up_text(6000, 90, 4000)] * 40, [f"{made_up_text(7000 + n, 60, 4000)} {item}" for n in range(20)]
    texts = [*clean, *toxic, *copies, *tainted]
    labels = [(n, None, int(300 <= n < 360)) for n in range(0, 360, 2)]
    rows = run(spark, documents(spark, texts), labels, [("i1", item)])
    ids = [r.doc_id for r in rows]
    assert sum(n < 300 for n in ids) > 150  # a Poisson draw with mean 1 leaves out a third, and repeats others
    assert sum(300 <= n < 360 for n in set(ids)) <= 3
    assert len({n for n in ids if 360 <= n < 400}) <= 1 and not any(n >= 400 for n in ids)
    assert ids != sorted(ids) and sum(a == b for a, b in zip(ids, ids[1:], strict=False)) < 20
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:n]) for n in range(len(rows))]


def test_odd_and_empty_tables(spark):
    odd = documents(spark, ODD_TEXTS * 2, ids=[None, *range(len(ODD_TEXTS) - 1)] * 2, sources=([None, "web"] * len(ODD_TEXTS))[: 2 * len(ODD_TEXTS)])
    rows = run(spark, odd, [(None, None, None), (1, 1, 1), (1, 1, 0)], [(None, None), ("a", "")])
    assert {r.doc_id for r in rows} <= {None, *range(len(ODD_TEXTS))}
    assert run(spark, documents(spark, [])) == []
