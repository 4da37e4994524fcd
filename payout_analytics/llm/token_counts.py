"""Token counts of whole texts from two lookup tables in each worker.

The first table holds the parts of text that are frequent in general, which a byte-pair
vocabulary lists by its making: each vocabulary entry that can stand alone, with the number
of its tokens.  It is small, has a fixed size, and is sent to every worker once.  The
second one is the worker's own and remembers the parts it had to encode.  Texts stay
where they are and nothing is shuffled.

Null texts count as empty and have no tokens.  Rows are counted one by one, so repeated
rows and null ids need no care.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payout_analytics.llm.batches import blocks, broadcast_file, strings
from payout_analytics.llm.token_units import UnitEncoder

MAX_TOKENS = 1024


def frequent_parts(definition: str) -> dict[str, int]:
    """Token counts of the vocabulary's own entries that are a word, with or without a space before it."""
    entries = json.loads(definition)["model"]["vocab"]
    words = [entry.replace("Ġ", " ") for entry in entries if entry.isascii() or entry[0] == "Ġ" and entry[1:].isascii()]
    words = [word for word in words if word.strip(" ") and " " not in word[1:]]
    return dict(zip(words, UnitEncoder(definition, len).encode(words), strict=True))


@functools.lru_cache(maxsize=2)
def _counter(definition: str, frequent: tuple) -> UnitEncoder:
    """One per worker process, which keeps it from task to task."""
    return UnitEncoder(definition, len, dict(frequent))


def token_counts(documents: DataFrame, tokenizer_file: str, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of every document."""
    definition = broadcast_file(documents.sparkSession, tokenizer_file)
    frequent = documents.sparkSession.sparkContext.broadcast(tuple(frequent_parts(definition.value).items()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value, frequent.value)
        for batch in blocks(batches, "text", 1 << 20):
            found = [sum(parts) for parts in counter(strings(batch.column("text")))]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"), "n_tokens": pa.array(found, pa.int64())})

    columns = documents.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    counted = columns.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > max_tokens)
