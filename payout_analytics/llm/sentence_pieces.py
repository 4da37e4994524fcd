"""SentencePiece ids of whole texts and back, from a table of distinct chunks.

The pieces of a byte-pair model trained on marked words begin with their white-space marks and
never run on into the next word's.  So a text's pieces are those of its chunks, one after the
other, where a chunk is a word with the marks before it.  Most chunks recur: each task lists the
chunks of its texts, encodes every distinct one that its worker hasn't met yet, once, and joins
the ids back by the chunks' positions.  Texts stay where they are.  (A table shared by all tasks
would have to be joined with every single word, which shuffles several times the corpus.)

The vocabulary is searched for pieces that run over a cut before anything is encoded.
Letters are also cut from the marks and digits around them if the vocabulary allows it.

Null texts count as empty and have just the begin and end ids.  Rows are encoded one by one, so
repeated rows and null ids need no care.  An empty table stays empty.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from payout_analytics.llm.batches import blocks, strings

MARK = "▁"
WORDS = re.compile(" *[^ ]+| +")
_LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
LETTERS_APART = re.compile(f" *[{_LATIN}]+| *[^ {_LATIN}]+| +")
# A line end has no piece of its own and is written as its byte, so nothing joins with it.
_BARRIER = "\n"

# What a worker remembers at most, in characters of chunks; beyond that it starts anew.
REMEMBERED_CHARACTERS = 8_000_000
LONGEST_REMEMBERED = 64

ENCODED_SCHEMA = "doc_id long, ids binary"
DECODED_SCHEMA = "doc_id long, ids binary, text string"


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class ChunkEncoder:
    """Ids of texts as packed 32-bit numbers, chunk by chunk."""

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        written = lambda n: not (self.library.is_byte(n) or self.library.is_control(n) or self.library.is_unknown(n))
        pieces = [self.library.id_to_piece(n).replace(MARK, " ") for n in range(self.library.get_piece_size()) if written(n)]
        whole = lambda cut: all(cut.fullmatch(piece) for piece in pieces)
        self.cut = next((cut for cut in (LETTERS_APART, WORDS) if whole(cut)), None)
        probe = f"  ﬁ Å  {_BARRIER} x "
        self.before = len(self.library.encode(_BARRIER))
        if self.cut is None or self.library.decode(self.library.encode(probe)) != probe or any(_BARRIER in piece for piece in pieces):
            raise ValueError("the model changes texts or has pieces that run over white space")
        self.begin, self.end = _packed([self.library.bos_id()]), _packed([self.library.eos_id()])
        self.seen: dict[str, bytes] = {}
        self.size = 0

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text with begin and end ids."""
        # The library puts a mark before every text that isn't empty.
        chunks = [self.cut.findall(f" {text}".replace(MARK, " ")) if text else [] for text in texts]
        if self.size > REMEMBERED_CHARACTERS:
            self.seen, self.size = {}, 0
        new = list(set().union(*chunks).difference(self.seen))
        ids = self.library.encode([_BARRIER + chunk for chunk in new], num_threads=1)
        table = dict(zip(new, (_packed(own[self.before :]) for own in ids), strict=True))
        self.seen.update(table)
        look = self.seen.__getitem__
        result = [b"".join([self.begin, *map(look, own), self.end]) for own in chunks]
        for chunk in new:
            if len(chunk) > LONGEST_REMEMBERED:
                del self.seen[chunk]
            else:
                self.size += len(chunk)
        return result


@functools.lru_cache(maxsize=2)
def _encoder(model: bytes) -> ChunkEncoder:
    """One per worker process, which keeps it from task to task."""
    return ChunkEncoder(model)


def _broadcast_model(df: DataFrame, model_file: str):
    with open(model_file, "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def encode(documents: DataFrame, model_file: str) -> DataFrame:
    """doc_id and the ids of every document, begin and end included, as little-endian 32-bit numbers in a row."""
    model = _broadcast_model(documents, model_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in blocks(batches, "text", 1 << 20):
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": pa.array(encoder(strings(batch.column("text"))), pa.binary())})

    return documents.select("doc_id", "text").mapInArrow(encoded, ENCODED_SCHEMA)


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """What ``encode`` gave, with the text that the library makes of the ids; null ids give an empty text."""
    model = _broadcast_model(encoded, model_file)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = _encoder(model.value).library
        for batch in blocks(batches, "ids", 4 << 20):
            texts = [library.decode(array("I", ids or b"").tolist()) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": batch.column("ids"), "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decoded, DECODED_SCHEMA)
