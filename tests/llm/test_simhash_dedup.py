import itertools
import random

import xxhash

from payout_analytics.llm.simhash_dedup import covering_masks, drop_near_duplicates, near_duplicates, near_links
from tests.llm.rows import ODD_TEXTS, documents, made_up_text


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(len(words) - 2)] if len(words) >= 3 else [b" ".join(words)] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest id reachable over pairs of at most three different bits, found by comparing all pairs."""
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3 and component[a] != component[b]:
                component[a] = component[b] = min(component[a], component[b])
                changed = True
    return component


def test_every_three_positions_are_left_out_by_a_table():
    masks = covering_masks(3)
    for positions in itertools.combinations(range(64), 3):
        assert any(not any(mask >> p & 1 for p in positions) for mask in masks)


def test_groups_equal_comparison_of_all_pairs(spark):
    long = made_up_text(5, 900).split()
    near = [" ".join([*long[: 30 * n], "changed", *long[30 * n + 1 :]]) for n in range(20)]
    texts = [*ODD_TEXTS, *near, " ".join(long).upper(), *(made_up_text(50 + n, 60) for n in range(20))]
    rows = near_duplicates(documents(spark, texts)).collect()
    prints = {n: plain_fingerprint(text) for n, text in enumerate(texts)}
    assert {r.doc_id: r.fingerprint for r in rows} == {n: f"{p:016x}" for n, p in prints.items()}
    assert {r.doc_id: r.component_id for r in rows} == plain_components(prints)


def test_large_buckets_lose_no_link(spark):
    chosen = random.Random(3)
    prints = {chosen.getrandbits(4) << 40 | chosen.getrandbits(8) for _ in range(150)} | {chosen.getrandbits(63) for _ in range(50)}
    nodes = spark.createDataFrame([(p, p) for p in sorted(prints)], "fingerprint long, node long")
    linked = {p: p for p in prints}

    def top(p):
        return p if linked[p] == p else top(linked[p])

    for a, b in near_links(nodes, piece=16).collect():
        assert (a ^ b).bit_count() <= 3
        linked[max(top(a), top(b))] = min(top(a), top(b))
    expected = plain_components({p: p for p in prints})
    assert {p: top(p) for p in prints} == expected


def test_repeated_and_missing_ids_and_empty_table(spark):
    rows = near_duplicates(documents(spark, ["one two three", "one two three", "four five six", "one two three"], ids=[4, 4, None, 2])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in rows) == [(-1, -1), (2, 2), (4, 2), (4, 2)]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_one_document_of_each_group_stays(spark):
    texts = ["one two three", "one two three", "four five six", "ONE two three", None, "", "seven eight nine ten", "seven eight nine ten"]
    given = documents(spark, texts, ids=[4, 4, None, 2, 9, 8, None, None]).selectExpr("*", "1 as component", "2 as copy")
    kept = drop_near_duplicates(given)
    assert kept.schema == given.schema
    assert sorted((r.doc_id or -1, r.text) for r in kept.collect()) == [(-1, "four five six"), (-1, "seven eight nine ten"), (2, "ONE two three"), (8, "")]
