"""Benchmark decontamination with suffix arrays over the training text.

Benchmark items are few; training documents are many.  So the training text is
cut into shards of whole documents, each shard gets a suffix array of its words,
and every suffix of every benchmark item is looked up in each shard by binary
search.  That yields the longest verbatim matches with their places, and the
occurrences of each item's windows, from which documents are judged.  Documents
never leave their task, so nothing is shuffled, and copies in any number cost
only their own length.

Words are the runs of ASCII letters and digits and of characters beyond ASCII,
with A-Z lower-cased.  An item's windows are its runs of ``WINDOW`` words; an item
with fewer words is one window.  A document is contaminated if words inside
occurrences of windows make up at least ``MIN_SHARE`` of its words.

Null and empty texts have no words, are never contaminated, and as items match
nothing.  Repeated items count once by their id.  Documents are judged row by row,
so repeated rows and null ids need no care, and further columns stay as they are.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from fractions import Fraction
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from payout_analytics.llm.batches import blocks, utf8

WINDOW = 13
MIN_SHARE = Fraction(1, 20)
# Bytes of benchmark text held at once; a larger benchmark is searched in several blocks.
BENCHMARK_BLOCK_BYTES = 16 << 20

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

REPORT_SCHEMA = """doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean,
    item_ids array<string>, longest_match long, longest_item string, longest_at long,
    hit_spans array<struct<first_word: long, n_words: long>>"""


def words(text: bytes) -> list[bytes]:
    return _WORD.findall(text.lower())


class ItemBlock:
    """Benchmark items as word numbers, grouped by window length.

    Items shorter than a window have a small vocabulary of their own, so they
    are searched apart from the others, each group only in text made of its words.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.ids = [item_id for item_id, _ in items]
        by_length: dict[int, list[tuple[int, list[int]]]] = {}
        for number, (_, text) in enumerate(items):
            numbers = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words(text)]
            if numbers:
                by_length.setdefault(min(window, len(numbers)), []).append((number, numbers))
        self.groups = [SuffixQueries(length, group, len(self.vocabulary)) for length, group in sorted(by_length.items())]


class SuffixQueries:
    """All suffixes of a group of items that are at least a window long."""

    def __init__(self, window: int, items: list[tuple[int, list[int]]], n_words: int):
        self.window = window
        self.text = np.concatenate([np.array([*numbers, 0], np.int64) for _, numbers in items])
        self.longest = max(len(numbers) for _, numbers in items)
        self.known = np.zeros(n_words + 1, bool)
        self.known[self.text] = True
        self.known[0] = False
        starts, owners, first = [], [], 0
        for item, numbers in items:
            count = len(numbers) - window + 1
            starts.append(np.arange(first, first + count))
            owners.append(np.full(count, item))
            first += len(numbers) + 1
        self.starts, self.owners = np.concatenate(starts), np.concatenate(owners)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of their suffixes, compared up to ``depth`` words at least (prefix doubling)."""
    rank, width = text, 1
    while True:
        later = np.zeros_like(rank)
        later[:-width] = rank[width:]
        key = rank * (int(rank.max()) + 1) + later if width < depth else rank
        order = np.argsort(key, kind="stable")
        if width >= depth:
            return order
        ranked = key[order]
        fresh = np.concatenate([[1], (ranked[1:] != ranked[:-1]).astype(np.int64)])
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(fresh)
        if rank[order[-1]] == len(rank):
            return order
        width *= 2


def bisect(text: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray, at: int, word: np.ndarray, right: bool) -> np.ndarray:
    """For each query, where ``word`` belongs among the suffixes low to high, which differ first in their word ``at``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        place = order[np.minimum(middle, len(order) - 1)] + at
        found = text[np.minimum(place, len(text) - 1)]
        below = open_ & ((found <= word) if right else (found < word))
        high = np.where(open_ & ~below, middle, high)
        low = np.where(below, middle + 1, low)
    return low


def find_windows(text: np.ndarray, order: np.ndarray, queries: SuffixQueries) -> tuple[np.ndarray, np.ndarray]:
    """For each query suffix, the range of the suffix array whose suffixes begin with its first window."""
    low, high = np.zeros(len(queries.starts), np.int64), np.full(len(queries.starts), len(order), np.int64)
    live = np.arange(len(queries.starts))
    for at in range(queries.window):
        word = queries.text[queries.starts[live] + at]
        left = bisect(text, order, low[live], high[live], at, word, right=False)
        right = bisect(text, order, left, high[live], at, word, right=True)
        low[live], high[live] = left, right
        live = live[left < right]
        if not len(live):
            break
    return low, high


class Shard:
    """Whole documents as one sequence of word numbers, 0 for words that no item has and between documents."""

    def __init__(self, texts: list[bytes], vocabulary: dict[bytes, int]):
        look = vocabulary.get
        parts, self.n_words = [], []
        for text in texts:
            found = words(text)
            self.n_words.append(len(found))
            parts.append(np.fromiter(map(look, found, repeat(0)), np.int64, len(found)))
            parts.append(np.zeros(1, np.int64))
        self.text = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        self.first = np.concatenate([[0], np.cumsum(np.array(self.n_words, np.int64) + 1)])

    def matches(self, queries: SuffixQueries) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each occurrence of a window: its place in the shard, its item and the length of the verbatim match from there."""
        known = queries.known[self.text]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
        starts, stops = edges[::2], edges[1::2]
        long_enough = stops - starts >= queries.window  # no other stretch of known words can hold a window
        starts, stops = starts[long_enough], stops[long_enough]
        none = np.zeros(0, np.int64)
        if not len(starts):
            return none, none, none
        lengths = stops - starts + 1  # with the unknown word, or the end of the document, behind it
        places = np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
        text = np.where(queries.known[self.text[places]], self.text[places], 0)
        order = suffix_array(text, queries.window)
        low, high = find_windows(text, order, queries)
        found = np.flatnonzero(low < high)
        counts = (high - low)[found]
        if not len(found):
            return none, none, none
        rows = np.repeat(low[found] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        at, suffix = order[rows], np.repeat(queries.starts[found], counts)
        length = np.full(len(at), queries.window, np.int64)
        live = np.arange(len(at))
        while len(live):  # how far each match goes on
            word = text[np.minimum(at[live] + length[live], len(text) - 1)]
            live = live[(word != 0) & (word == queries.text[suffix[live] + length[live]])]
            length[live] += 1
        return places[at], np.repeat(queries.owners[found], counts), length


def judge(texts: list[bytes], item_blocks: list[Broadcast], window: int) -> list[dict]:
    """What each document shares with the benchmark."""
    n_docs = len(texts)
    items: list[set[str]] = [set() for _ in texts]
    longest: list[tuple[int, str, int]] = [(0, "", -1)] * n_docs
    covered = None
    for broadcast in item_blocks:
        block = broadcast.value
        if len(item_blocks) > 1:  # a worker holds one block at a time and reads the next from its disk
            vars(broadcast).pop("_value", None)
        shard = Shard(texts, block.vocabulary)
        change = np.zeros(len(shard.text) + 1, np.int64)
        for queries in block.groups:
            at, item, length = shard.matches(queries)
            where = np.unique(at)
            change[where] += 1
            change[where + queries.window] -= 1
            doc = np.searchsorted(shard.first, at, side="right") - 1
            for d, i in np.unique(np.stack([doc, item]), axis=1).T.tolist():
                items[d].add(block.ids[i])
            best = np.lexsort((at, -length, doc))
            best = best[np.unique(doc[best], return_index=True)[1]]
            for d, i, a, n in zip(doc[best].tolist(), item[best].tolist(), at[best].tolist(), length[best].tolist(), strict=True):
                if n > longest[d][0]:
                    longest[d] = (n, block.ids[i], a - int(shard.first[d]))
        now = np.cumsum(change[:-1]) > 0
        covered = now if covered is None else covered | now
    result = []
    if covered is None:
        shard, covered = Shard(texts, {}), np.zeros(sum(len(words(t)) + 1 for t in texts), bool)
    for d in range(n_docs):
        first, n_words = int(shard.first[d]), shard.n_words[d]
        hit = covered[first : first + n_words]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8)))
        n_hit, ids = int(hit.sum()), sorted(items[d])
        result.append({
            "n_words": n_words,
            "n_hit": n_hit,
            "n_items": len(ids),
            "items_sha256": hashlib.sha256(",".join(ids).encode()).hexdigest(),
            "contaminated": n_hit > 0 and n_hit >= MIN_SHARE * n_words,
            "item_ids": ids,
            "longest_match": longest[d][0],
            "longest_item": longest[d][1] or None,
            "longest_at": longest[d][2] if longest[d][0] else None,
            "hit_spans": [{"first_word": a, "n_words": b - a} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True)],
        })
    return result


def benchmark_blocks(benchmark: DataFrame, window: int, max_bytes: int = BENCHMARK_BLOCK_BYTES) -> list[Broadcast]:
    """The items in blocks of bounded size, each sent to the executors once."""
    context = benchmark.sparkSession.sparkContext
    result, items, size = [], [], 0
    for item_id, text in benchmark.select("item_id", "text").toLocalIterator():
        if items and size + len(text or "") > max_bytes:
            result.append(context.broadcast(ItemBlock(items, window)))
            items, size = [], 0
        items.append(("" if item_id is None else str(item_id), (text or "").encode()))
        size += len(text or "")
    return [*result, context.broadcast(ItemBlock(items, window))] if items else result


def contamination_report(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: how much of it, and which items, the benchmark shares with it, and where."""
    items = benchmark_blocks(benchmark, window)
    names = [field.split()[0] for field in ("n_words", "n_hit", "n_items", "items_sha256", "contaminated", "item_ids", "longest_match", "longest_item", "longest_at", "hit_spans")]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = judge(utf8(batch.column("text")), items, window)
            columns = {name: [row[name] for row in found] for name in names}
            columns["hit_spans"] = pa.array(columns["hit_spans"], pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())])))
            columns |= {name: pa.array(columns[name], pa.string()) for name in ("items_sha256", "longest_item")}
            columns |= {name: pa.array(columns[name], pa.int64()) for name in ("longest_match", "longest_at")}
            columns["item_ids"] = pa.array(columns["item_ids"], pa.list_(pa.string()))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **columns})

    return documents.select("doc_id", "text").mapInArrow(report, REPORT_SCHEMA)


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that are not contaminated, with all their columns."""
    items = benchmark_blocks(benchmark, window)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = judge(utf8(batch.column("text")), items, window)
            yield batch.filter(pa.array([not row["contaminated"] for row in found], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)
