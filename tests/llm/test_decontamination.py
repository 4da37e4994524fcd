import hashlib
import re

from payout_analytics.llm.decontamination import contamination_report, remove_contaminated
from tests.llm.rows import ODD_TEXTS, documents, made_up_text


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_report(text, items):
    """Every window of every item compared with every place of the document."""
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        item_words = words(item)
        size = min(13, len(item_words))
        windows = {tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)} if size else set()
        for at in range(len(own) - size + 1):
            if tuple(own[at : at + size]) in windows:
                hit |= set(range(at, at + size))
                found.add(str(item_id))
    ids = ",".join(sorted(found))
    return len(own), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), len(hit) > 0 and 20 * len(hit) >= len(own)


def cases():
    items = [(n, made_up_text(100 + n, 30 + n)) for n in range(12)]
    items += [(12, "Short one"), (13, None), (14, ""), (15, "word1"), (3, items[3][1]), (110, made_up_text(103, 20))]
    passage = items[4][1].split()
    texts = [
        *ODD_TEXTS,
        items[5][1].upper(),
        made_up_text(7, 500) + " " + " ".join(passage[3:17]) + " " + made_up_text(8, 500),
        " ".join(passage[3:15]),
        "! ".join(passage[:14]) + " " + " ".join(passage[1:20]),
        f"{items[6][1]} short ONE, {items[7][1]}",
        " ".join([items[3][1]] * 5),
        made_up_text(9, 2000, vocabulary=3),
    ]
    return items, texts


def test_equals_plain_comparison(spark):
    items, texts = cases()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = contamination_report(documents(spark, texts), benchmark).collect()
    assert len(rows) == len(texts)
    for row in rows:
        found = (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated)
        assert found == plain_report(texts[row.doc_id], items), texts[row.doc_id][:80]
        assert sum(span.n_words for span in row.hit_spans) == row.n_hit


def test_longest_match_and_its_place(spark):
    item = made_up_text(3, 40, vocabulary=10_000).split()
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    row = contamination_report(documents(spark, ["x y " + " ".join(item[5:30]) + " z"]), benchmark).first()
    assert (row.longest_match, row.longest_item, row.longest_at) == (25, "7", 2)


def test_removal_keeps_columns_and_repeated_rows(spark):
    items, texts = cases()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    given = documents(spark, [*texts, "clean", "clean"], ids=[None] * (len(texts) + 2)).selectExpr("*", "1 as n_hit")
    kept = remove_contaminated(given, benchmark)
    assert kept.schema == given.schema
    expected = [t for t in [*texts, "clean", "clean"] if not plain_report(t, items)[4]]
    assert sorted(r.text or "" for r in kept.collect()) == sorted(t or "" for t in expected)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    row = contamination_report(documents(spark, ["some text"]), none).first()
    assert (row.n_words, row.n_hit, row.contaminated) == (2, 0, False)
    assert contamination_report(documents(spark, []), none).count() == 0
