"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits.  Each bit position gets a nonzero vector of
``radius + 1`` bits, and for each nonzero vector v there is one table, which keeps
the positions whose vector has an odd inner product with v.  For any ``radius``
positions some v has an even product with all of them, so two fingerprints that
differ in no more bits agree on all that this table keeps: every pair within the
radius collides in a table, without exception.

Equal fingerprints are first brought together, so exact copies in any number are one
node.  A bucket of a table is compared in pieces of ``PIECE`` fingerprints, each pair
of pieces in a task of its own, so a bucket with very many different fingerprints
spreads over the cluster.  A comparison returns at most one link per fingerprint
(enough to connect what belongs together), never all pairs.

Null texts and texts without words have the fingerprint zero and are linked like any
others.  Rows with a null doc_id get a component like all others; it is null only if
no row of it has an id.  Repeated rows get one row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payout_analytics.llm.batches import blocks, stored, utf8

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
# Fingerprints of a bucket that are compared with each other at once.
PIECE = 4096

_BIT = np.uint64(1) << np.arange(63, -1, -1, dtype=np.uint64)


def fingerprints(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The fingerprint of each text: a bit is 1 if more than half the shingle hashes have it."""
    digest, seed, counts, hashes = xxhash.xxh64_intdigest, HASH_SEED, [], []
    for text in texts:
        words = text.lower().split()  # bytes are split at ASCII white space, and only A-Z change case
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)) if len(words) >= shingle_words else [b" ".join(words)] * bool(words)
        own = [digest(shingle, seed) for shingle in shingles]
        counts.append(len(own))
        hashes.append(np.array(own, np.uint64))
    result = np.zeros(len(texts), np.uint64)
    for i, (own, count) in enumerate(zip(hashes, counts, strict=True)):
        ones = np.zeros(64, np.int64)
        for start in range(0, count, 1 << 16):
            octets = own[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(octets, axis=1).sum(axis=0, dtype=np.int32)
        result[i] = _BIT[2 * ones > count].sum(dtype=np.uint64)
    return result


def covering_masks(radius: int = MAX_BITS) -> list[int]:
    """The bits that each table keeps; any ``radius`` positions are all left out by some table."""
    vectors = 2 ** (radius + 1) - 1
    own = [1 + position % vectors for position in range(64)]
    return [sum(1 << position for position in range(64) if (own[position] & v).bit_count() % 2) for v in range(1, vectors + 1)]


def document_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, a hash of the text, and the fingerprint (as a signed 64-bit integer) of each row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            found = fingerprints(utf8(batch.column("text")), shingle_words)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "fingerprint": pa.array(found.view(np.int64))})

    return documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(compute, "doc_id long, text_hash long, fingerprint long")


def _links_of_bucket(prints: np.ndarray, sides: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what lies within ``max_bits``: between the sides if there are two, else within the one."""
    first = np.flatnonzero(sides == sides[0])
    other = np.flatnonzero(sides != sides[0])
    root = np.arange(len(prints))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    for at, i in enumerate(first.tolist()):
        against = other if len(other) else first[at + 1 :]
        near = against[np.bitwise_count(prints[against] ^ prints[i]) <= max_bits]
        near = near[root[near] != root[i]]
        for j in near.tolist():
            a, b = top(i), top(j)
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append((i, j))
    return links


def _compare(max_bits: int):
    """Compare the fingerprints of each bucket piece; the rows of a bucket follow each other."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None

        def links(table: pa.Table) -> pa.RecordBatch:
            keys = np.stack([table.column(c).to_numpy() for c in ("table_no", "bucket", "piece", "other_piece")])
            prints, nodes = table.column("fingerprint").to_numpy().view(np.uint64), table.column("node").to_numpy()
            sides = table.column("side").to_numpy()
            edges = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            starts, stops = np.concatenate([[0], edges]), np.concatenate([edges, [table.num_rows]])
            found = []
            for start, stop in zip(starts[stops - starts > 1].tolist(), stops[stops - starts > 1].tolist(), strict=True):
                found += [(start + i, start + j) for i, j in _links_of_bucket(prints[start:stop], sides[start:stop], max_bits)]
            pairs = np.array(found, np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_pydict({"a": nodes[pairs[:, 0]], "b": nodes[pairs[:, 1]]})

        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if rest is None else pa.concat_tables([rest, table])
            last = [table.column(c)[-1].as_py() for c in ("table_no", "bucket", "piece", "other_piece")]
            keys = np.stack([table.column(c).to_numpy() for c in ("table_no", "bucket", "piece", "other_piece")])
            whole = int((keys != np.array(last)[:, None]).any(axis=0).sum())  # the last bucket may go on in the next batch
            if whole:
                yield links(table.slice(0, whole).combine_chunks())
            rest = table.slice(whole).combine_chunks()
        if rest is not None and rest.num_rows:
            yield links(rest)

    return compare


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS, piece: int = PIECE) -> DataFrame:
    """Links (a, b) between nodes that connect all whose fingerprints differ in at most ``max_bits`` bits.

    ``nodes`` has one row per fingerprint: fingerprint, node.
    """
    tables = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)) for mask in covering_masks(max_bits))))
    keyed = nodes.select("fingerprint", "node", tables.alias("table_no", "bucket"))
    shared = keyed.groupBy("table_no", "bucket").agg(F.count("*").alias("size")).filter("size > 1")
    pieces = F.ceil(F.col("size") / F.lit(piece)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("pieces")).cast("int")
    pairs = (
        keyed.join(shared, ["table_no", "bucket"])
        .withColumn("pieces", pieces)
        .withColumn("side", own)
        .withColumn("against", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select(
            "table_no", "bucket", F.least("side", "against").alias("piece"), F.greatest("side", "against").alias("other_piece"),
            "side", "fingerprint", "node",
        )
    )
    keys = ["table_no", "bucket", "piece", "other_piece"]
    return pairs.repartition(*keys).sortWithinPartitions(*keys, "fingerprint").mapInArrow(_compare(max_bits), "a long, b long").distinct()


def _toward_least(links: DataFrame, condition: Column) -> DataFrame:
    """For each node a, the smallest of it and its neighbours; neighbours that meet the condition are linked to that."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a").filter(condition).select(F.col("b").alias("a"), F.col("least").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each linked node: the smallest node that links lead to.

    Alternates two steps until nothing changes: each node ties its larger neighbours
    to its smallest one, then ties its smaller neighbours and itself to the smallest.
    All steps are joins and minima, so a node with very many links spreads over tasks.
    """
    both = lambda df: df.union(df.select(F.col("b").alias("a"), F.col("a").alias("b")))
    mark = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    stars = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := mark(stars)) != before:
        before = now
        larger = _toward_least(both(stars), F.col("b") > F.col("a")).filter("a <> b")
        downward = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        downward = stored(downward, "links")
        least = downward.groupBy("a").agg(F.min("b").alias("b"))
        smaller = _toward_least(downward, F.lit(True)).filter("a <> b").union(least).distinct()
        stars = stored(smaller, "links")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(stars.select("b", "b")).distinct()


def _first_of_group(documents: DataFrame, first: Column, shingle_words: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of each row, and for each fingerprint its component and the smallest ``first`` of its whole group.

    Rows are summed up by fingerprint before groups are formed, so a group's copies never meet.
    """
    prints = stored(document_fingerprints(documents, shingle_words), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min(first).alias("first")).withColumn("node", F.col("fingerprint")), "nodes")
    components = connected_components(near_links(nodes, max_bits))
    return prints, nodes.join(components, "node", "left").select("fingerprint", "first", F.coalesce("component", "node").alias("component"))


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id among all that links lead to."""
    prints, nodes = _first_of_group(documents, F.col("doc_id"), shingle_words, max_bits)
    smallest = nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = nodes.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group, the one with the smallest doc_id, with all its columns."""
    first = F.struct(F.col("doc_id").isNull().alias("without_id"), "doc_id", "text_hash")
    _, nodes = _first_of_group(documents, first, shingle_words, max_bits)
    firsts = nodes.groupBy("component").agg(F.min("first").alias("first"))
    chosen = firsts.select(F.col("first.doc_id").alias("chosen_id"), F.col("first.text_hash").alias("chosen_hash"))
    given = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    kept = given.join(chosen, (F.col("own_hash") == F.col("chosen_hash")) & F.col("own_id").eqNullSafe(F.col("chosen_id")), "left_semi")
    # Repeated rows have the same id and text; one of them stays.
    copies = Window.partitionBy("own_hash", "own_id").orderBy("own_hash")
    return kept.withColumn("copy", F.row_number().over(copies)).filter("copy = 1").select("document.*")
