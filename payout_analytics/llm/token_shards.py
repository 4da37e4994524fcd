"""Token ids of a corpus in compressed shards that can be read, counted and searched in place.

Documents are dealt out by ranges of their ids, or stay in the order they are given in, and are
encoded, each followed by an end token.
Consecutive documents fill a shard of about ``SHARD_TOKENS`` tokens, whose ids are stored as
a wavelet matrix.  A shard is one row of a Parquet data set (columns of ``SHARD_SCHEMA``),
so any file system that Spark writes to can hold it:

* ``part`` and ``number`` order the shards; where a shard begins in the corpus isn't stored
  but follows from the sizes of those before (``first_tokens``);
* ``doc_ids`` and ``doc_tokens`` name the documents in order and their tokens;
* ``planes`` holds the bit planes, highest bit first, each padded to whole bytes.

Null texts count as empty and have just the end token.  Documents with equal ids follow each
other in the order of their texts; null ids come first.  An empty table gives no shards.
"""

from __future__ import annotations

import functools
import json
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payout_analytics.llm.batches import blocks, broadcast_file, strings
from payout_analytics.llm.token_units import UnitEncoder
from payout_analytics.llm.wavelet import WaveletMatrix

END_TOKEN = 1
SHARD_TOKENS = 1 << 20

SHARD_SCHEMA = "part int, number int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, planes binary"
DOCUMENT_SCHEMA = "part int, number int, doc_id long, own_start long, n_tokens long, ids_crc32 long"


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _drops_space_and_case(definition: str) -> bool:
    """Whether a tokenizer lower-cases texts and leaves white space out of its pieces."""
    settings = json.loads(definition)
    steps = (settings["normalizer"] or {}).get("normalizers", [])
    cuts = (settings["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    return any(step["type"] == "Lowercase" for step in steps) and cuts[0].get("behavior") == "Removed"


@functools.lru_cache(maxsize=2)
def _encoder(definition: str) -> UnitEncoder:
    """One per worker process, which keeps it from task to task."""
    return UnitEncoder(definition, _packed, words_only=_drops_space_and_case(definition))


def write_shards(documents: DataFrame, tokenizer_file: str, path: str, end_token: int = END_TOKEN, shard_tokens: int = SHARD_TOKENS, by_id: bool = True) -> None:
    """Encode all documents and write their shards to a new folder, by ascending id or else in the order given."""
    definition = broadcast_file(documents.sparkSession, tokenizer_file)
    end = _packed([end_token])

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = _encoder(definition.value), TaskContext.get().partitionId(), 0
        doc_ids, encoded, size = [], [], 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(encoded), "<u4")
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()), pa.array([number], pa.int32()), pa.array([len(ids)], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                    pa.array([[len(own) // 4 for own in encoded]], pa.list_(pa.int64())), pa.array([WaveletMatrix.build(ids).to_bytes()], pa.binary()),
                ],
                ["part", "number", "n_tokens", "doc_ids", "doc_tokens", "planes"],
            )

        for batch in blocks(batches, "text", 1 << 20):
            for doc_id, parts in zip(batch.column("doc_id").to_pylist(), encoder(strings(batch.column("text"))), strict=True):
                doc_ids.append(doc_id)
                encoded.append(b"".join([*parts, end]))
                size += len(encoded[-1]) // 4
                if size >= shard_tokens:
                    yield shard()
                    number, doc_ids, encoded, size = number + 1, [], [], 0
        if doc_ids:
            yield shard()

    ordered = documents.select("doc_id", "text")
    if by_id:
        ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shards of a folder."""
    return spark.read.schema(SHARD_SCHEMA).parquet(path)


def first_tokens(shards: DataFrame) -> DataFrame:
    """part, number and ``first_token`` of each shard: the number of tokens in all shards before it."""
    # One row per part, of which there are as many as tasks wrote, is all that has to be in order in one place.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("size")).select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("part_first"))
    within = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    sizes = shards.select("part", "number", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("own_first"))
    return sizes.join(parts, "part").select("part", "number", (F.col("part_first") + F.col("own_first")).alias("first_token"))


def shard_documents(shards: DataFrame) -> DataFrame:
    """Each document of the shards: its first token's place in the corpus, its tokens and the checksum of their ids.

    Shards are read where they lie; only what is found in them meets their places.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, number, size, doc_ids, doc_tokens, planes = (batch.column(c)[row].as_py() for c in ("part", "number", "n_tokens", "doc_ids", "doc_tokens", "planes"))
                ids = WaveletMatrix.from_bytes(size, planes).values().astype("<u4")
                stops = np.cumsum(doc_tokens)
                starts = stops - doc_tokens
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([part] * len(doc_ids), pa.int32()),
                    "number": pa.array([number] * len(doc_ids), pa.int32()),
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "own_start": pa.array(starts),
                    "n_tokens": pa.array(doc_tokens, pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)], pa.int64()),
                })

    found = shards.mapInArrow(documents, DOCUMENT_SCHEMA).join(first_tokens(shards), ["part", "number"])
    return found.select("doc_id", (F.col("first_token") + F.col("own_start")).alias("start"), "n_tokens", "ids_crc32")


def token_places(shards: DataFrame, token: int) -> DataFrame:
    """Where a token occurs: doc_id, its place in the corpus and in the document.

    Each shard is asked for the token's occurrences by rank and select; its other tokens aren't decoded.
    """

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, number, size, doc_ids, doc_tokens, planes = (batch.column(c)[row].as_py() for c in ("part", "number", "n_tokens", "doc_ids", "doc_tokens", "planes"))
                matrix = WaveletMatrix.from_bytes(size, planes)
                at = np.array([matrix.locate(token, n) for n in range(matrix.count(token))], np.int64)
                stops = np.cumsum(doc_tokens)
                owner = np.searchsorted(stops, at, side="right")
                columns = [part] * len(at), [number] * len(at), [doc_ids[d] for d in owner], at, at - (stops - doc_tokens)[owner]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), *[pa.int64()] * 3), strict=True)], ["part", "number", "doc_id", "own_place", "place_in_document"])

    found = shards.mapInArrow(places, "part int, number int, doc_id long, own_place long, place_in_document long")
    return found.join(first_tokens(shards), ["part", "number"]).select("doc_id", (F.col("first_token") + F.col("own_place")).alias("place"), "place_in_document")
