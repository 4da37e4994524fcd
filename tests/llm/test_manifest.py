from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from payout_analytics.llm import manifest
from tests.llm.rows import ODD_TEXTS, documents

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, root string, path string"


def plain_digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(doc_id, text, lang, source, n_chars):
    return plain_digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_tree(nodes):
    """The top node, and for each node at the bottom its siblings before and after it, level by level."""
    paths, own, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for path, at, n in zip(paths, own, range(len(nodes)), strict=True):
            run = level[at // 8 * 8 : at // 8 * 8 + 8]
            path.append((run[: at % 8], run[at % 8 + 1 :]))
            own[n] = at // 8
        level = [plain_digest(*level[n : n + 8]) for n in range(0, len(level), 8)]
    return level[0], paths


def plain_manifest(rows):
    """Sorted (doc_id, leaf, subroot, root, proof) of rows in a document's column order."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode(), r[0] is not None, r[0] or 0, plain_leaf(*r))):
        groups.setdefault(row[2], []).append(row)
    trees = [plain_tree([plain_leaf(*row) for row in own]) for own in groups.values()]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    result = []
    for own, (subroot, paths), top in zip(groups.values(), trees, tops, strict=True):
        for row, path in zip(own, paths, strict=True):
            result.append((row[0], plain_leaf(*row), subroot, root, plain_digest(*(x for before, after in path + top for x in before + after))))
    return sorted(result, key=str)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 9}, {"en": 8, None: 1}, {"en": 150, "de": 65, None: 7, "": 1, "Fr": 2, "zh": 64}, {f"l{n}": 1 + n % 3 for n in range(20)}])
def test_equals_a_plain_tree(spark, sizes):
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 37 % 1009, ODD_TEXTS[n % len(ODD_TEXTS)], lang, None if n % 5 == 0 else "web", None if n % 7 == 0 else n))
    if len(rows) > 200:  # repeated rows, ids that differ in text only, and null ids
        rows += [rows[0], rows[0], (rows[1][0], "other", *rows[1][2:]), (None, "a", "en", "web", 1), (None, "b", "en", "web", 1)]
    given = spark.createDataFrame([(*row, "x", "y") for row in rows], DOCUMENT).repartition(4)
    found = manifest.verified_documents(given, F.col("text")).collect()
    assert all(row.verified and row.folded_root == row.root for row in found)
    assert sorted((tuple(row)[:5] for row in found), key=str) == plain_manifest(rows)


def test_any_change_to_a_text_shows(spark):
    given = documents(spark, [f"Text {n}" for n in range(30)])
    received = F.when(F.col("doc_id") % 3 == 0, F.lower("text")).when(F.col("doc_id") == 1, F.lit(None)).otherwise(F.col("text"))
    found = manifest.verified_documents(given, received).collect()
    assert {row.doc_id for row in found if not row.verified} == {1, *range(0, 30, 3)}
    assert all(row.verified == (row.folded_root == row.root) for row in found)


def test_fields_do_not_run_into_each_other(spark):
    row = spark.sql("select 'a' a, 'b:1' b, cast(null as string) c, '' d").select(manifest.leaf_digest(F.col("a"), F.col("b"), F.col("c"), F.col("d")))
    assert row.first()[0] == plain_digest("1:a", "3:b:1", "-", "0:")


def test_empty_table(spark):
    found = manifest.verified_documents(documents(spark, []), F.col("text"))
    assert found.count() == 0 and found.columns[:2] == ["doc_id", "leaf"]
