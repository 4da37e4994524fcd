"""Exact top-k search by inner product with columnar branch and bound.

Candidates stay where they are: each task takes its vectors in blocks, one row of numbers per
dimension.  For a query, the inner products with a whole block grow by ``STEP`` dimensions at a time.
What the remaining dimensions can still add is at most the product of the lengths of the two
remainders (Cauchy and Schwarz).  Candidates whose upper bound is below the k-th best lower bound, or
below the k-th best score of the blocks before, are dropped, and the survivors compacted, before
the next dimensions are read.  A task returns k rows for each query, from which the best k overall are taken.

Queries are sent to the tasks in groups of at most ``GROUP_BYTES``, with one pass over the candidates for each group.

Vectors that are null, or hold null or non-finite components, take no part.  Shorter vectors count
as filled up with zeros.  Ties go to the smaller id.  A row never finds rows with its own id.  Of
queries that share an id, only the one with the greatest vector is asked; candidates that share one are all found.
Scores are exact; those beyond a long count as the greatest or smallest one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEVELS = 256
STEP = 16
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 512
GROUP_BYTES = 32 << 20

BLOCK_SCHEMA = "ids binary, width int, vectors binary"
FOUND_SCHEMA = "query_id long, vec_id long, score long"
# Sums of whole numbers below this are exact as doubles.
EXACT = float(1 << 53)
LONGEST = (1 << 63) - 1


def quantized(vectors: pa.Array) -> np.ndarray:
    """Whole numbers, one row per dimension and one column per vector, shorter vectors filled up with zeros."""
    found = vectors.to_pylist()
    block = np.zeros((len(found), max(map(len, found), default=0)))
    for row, vector in zip(block, found, strict=True):
        row[: len(vector)] = vector
    # No component's product with another one, or with the levels, may become infinite.
    return np.ascontiguousarray(np.floor(LEVELS * np.clip(block, -1e150, 1e150)).T)


def packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Quantized vectors in blocks: the ids, and the components dimension by dimension."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                block = quantized(part.column("embedding"))
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([part.column("vec_id").to_numpy(zero_copy_only=False).astype("<i8").tobytes()], pa.binary()),
                    "width": pa.array([len(block)], pa.int32()),
                    "vectors": pa.array([block.astype("<f8").tobytes()], pa.binary()),
                })

    return vectors.mapInArrow(pack, BLOCK_SCHEMA)


def unpacked(ids: bytes, width: int, vectors: bytes) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, "<i8")
    return own, np.frombuffer(vectors, "<f8").reshape(width, len(own))


def _remainders(block: np.ndarray) -> np.ndarray:
    """Length of each vector's part from each step on, and zero at the end."""
    squares = np.add.reduceat(block**2, np.arange(0, len(block), STEP), axis=0) if len(block) else np.zeros((0, block.shape[1]))
    return np.sqrt(np.concatenate([np.cumsum(squares[::-1], axis=0)[::-1], np.zeros((1, block.shape[1]))]))


def best_of_block(query: np.ndarray, query_rest: np.ndarray, block: np.ndarray, rest: np.ndarray, ids: np.ndarray, k: int, least: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Places in the block and scores of the k best candidates; those below ``least`` may be left out."""
    alive, sums = np.arange(len(ids)), np.zeros(len(ids))
    for step, first in enumerate(range(0, len(query), STEP)):
        part = block[first : first + STEP]
        sums = sums + query[first : first + STEP] @ (part if len(alive) == len(ids) else part[:, alive])
        open_ = query_rest[step + 1] * rest[step + 1, alive] + 0.5  # scores are whole numbers, so half of one covers rounding
        bound = max(least, np.partition(sums - open_, len(alive) - k)[len(alive) - k]) if len(alive) > k else least
        keep = sums + open_ >= bound
        if not keep.all():
            alive, sums = alive[keep], sums[keep]
            if not len(alive):
                break
    order = np.lexsort((ids[alive], -sums))[:k]
    return alive[order], sums[order]


def exact_scores(query: np.ndarray, block: np.ndarray) -> list[int]:
    """Inner products of any size, cut to what a long holds."""
    own = [int(x) for x in query]
    return [min(max(sum(a * int(b) for a, b in zip(own, column, strict=True)), -LONGEST - 1), LONGEST) for column in block.T]


def _merged(best: list[tuple[int, int]], more: list[tuple[int, int]], k: int) -> list[tuple[int, int]]:
    """The k first of (negative score, id)."""
    return sorted(best + more)[:k] if more else best


def search(batches: Iterator[pa.RecordBatch], queries: list[tuple[np.ndarray, np.ndarray]], k: int, rows: int) -> Iterator[pa.RecordBatch]:
    """The k best of all candidates in the batches for each query."""
    best = [[[] for _ in ids] for ids, _ in queries]
    asked = [(ids, block, _remainders(block), np.abs(block).max(axis=0, initial=0.0)) for ids, block in queries]
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            ids, whole = part.column("vec_id").to_numpy(zero_copy_only=False).astype(np.int64), quantized(part.column("embedding"))
            largest = np.abs(whole).max(axis=0, initial=0.0)
            for (query_ids, query_block, query_rest, query_largest), own_best in zip(asked, best, strict=True):
                width = min(len(whole), len(query_block))  # beyond the shorter one all products are zero
                block = whole[:width]
                rest = _remainders(block)
                if width < len(query_block):
                    query_rest = _remainders(query_block[:width])
                for column, query_id in enumerate(query_ids.tolist()):
                    query, found = query_block[:width, column], own_best[column]
                    small = largest * (query_largest[column] * max(width, 1)) < EXACT
                    if small.all():
                        places, usable = None, (block, rest, ids)
                    else:  # products with these few vectors don't fit into a double
                        places = np.flatnonzero(small)
                        usable = block[:, places], rest[:, places], ids[places]
                        large = np.flatnonzero(~small)
                        scores = exact_scores(query, block[:, large])
                        found = _merged(found, [(-score, i) for score, i in zip(scores, ids[large].tolist(), strict=True) if i != query_id], k)
                    own = int((usable[2] == query_id).sum())
                    least = float(-found[-1][0]) if len(found) == k else -np.inf
                    at, scores = best_of_block(query, query_rest[:, column], *usable, k + own, least)
                    more = [(-int(score), i) for score, i in zip(scores.tolist(), usable[2][at].tolist(), strict=True) if i != query_id]
                    own_best[column] = _merged(found, more, k)
    found = [(query_id, i, -score) for (query_ids, _), group in zip(queries, best, strict=True) for query_id, own in zip(query_ids.tolist(), group, strict=True) for score, i in own]
    yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in (zip(*found, strict=True) if found else ([], [], []))], ["query_id", "vec_id", "score"])


def query_groups(queries: DataFrame, rows: int) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """The queries in blocks, as many at a time as fit into ``GROUP_BYTES``."""
    group, size = [], 0
    for block in packed(queries, rows).toLocalIterator():
        if group and size + len(block.vectors) > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(unpacked(bytes(block.ids), block.width, bytes(block.vectors)))
        size += len(block.vectors)
    if group:
        yield group


def top_k(embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the k best candidates of each query row."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
    queries = usable.filter(is_query).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    rows = CANDIDATE_BLOCK
    passes = []
    for group in query_groups(queries, QUERY_BLOCK):
        shared = embeddings.sparkSession.sparkContext.broadcast(group)
        passes.append(usable.mapInArrow(lambda batches, shared=shared: search(batches, shared.value, k, rows), FOUND_SCHEMA))
    best = functools.reduce(DataFrame.union, passes) if passes else embeddings.sparkSession.createDataFrame([], FOUND_SCHEMA)
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
