"""Chat conversations as token sequences with a loss mask, assembled from separately encoded segments.

A turn becomes ``<|im_start|>`` role ``<|im_sep|>`` text ``<|im_end|>``.  Role and text are
encoded on their own and the three control tokens, whose ids follow the tokenizer's
vocabulary, are put between them, so no text can ever produce a control token.  For
readers of the rendered string, control strings inside texts are escaped as well: the
``|`` of ``<|`` gets a backslash before it, and one more where there are some already,
which can be undone exactly.

The loss mask covers the encoded texts of assistant turns.  It comes from a prefix sum
over +1 where such a text starts and -1 where it ends.

Encoding happens turn by turn where the rows lie.  Turns then meet by conversation,
in order, and are joined in a stream into pieces of at most ``PIECE_TOKENS`` tokens, so
a conversation of any length passes through in little memory.

Null texts and roles count as empty; turns are ordered by number (null first), then
by the token ids of role and text, and repeated rows are kept.  A null conv_id is a conversation of its own.
An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payout_analytics.llm.batches import blocks, broadcast_file, strings

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
LEARNED_ROLE = "assistant"
PIECE_TOKENS = 1 << 20

_CONTROL = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")

PIECE_SCHEMA = "conv_id long, piece int, token_ids binary, loss_mask binary"
SUMMARY_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_tokens long, n_loss_tokens long"


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


class ChatTokenizer:
    """A tokenizer with the template's control tokens after its vocabulary."""

    def __init__(self, definition: str):
        self.inner = Tokenizer.from_str(definition)
        self.inner.encode_special_tokens = True  # the tokenizer's own control strings are ordinary text here
        size = self.inner.get_vocab_size()
        self.start, self.separator, self.end = size, size + 1, size + 2

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.inner.encode_batch_fast([escape(text) for text in texts], add_special_tokens=False)]

    def decode(self, ids: np.ndarray) -> str:
        return self.inner.decode(ids.tolist(), skip_special_tokens=False)


def encoded_turns(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Each turn's role and text as little-endian 32-bit token ids."""
    definition = broadcast_file(conversations.sparkSession, tokenizer_file)
    pack = lambda ids: np.array(ids, "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChatTokenizer(definition.value)
        for batch in blocks(batches, "text", 1 << 20):
            roles, texts = strings(batch.column("role")), strings(batch.column("text"))
            known = {role: pack(ids) for role, ids in zip(sorted(set(roles)), tokenizer.encode(sorted(set(roles))), strict=True)}
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch.column("conv_id"),
                "turn": batch.column("turn"),
                "role_ids": pa.array([known[role] for role in roles], pa.binary()),
                "text_ids": pa.array([pack(ids) for ids in tokenizer.encode(texts)], pa.binary()),
                "learned": pa.array([role == LEARNED_ROLE for role in roles], pa.bool_()),
            })

    columns = conversations.select("conv_id", "turn", "role", "text")
    return columns.mapInArrow(encode, "conv_id long, turn long, role_ids binary, text_ids binary, learned boolean")


def assemble(turns: Iterable[tuple[np.ndarray, np.ndarray, bool]], tokenizer: ChatTokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Token ids and loss mask of consecutive turns, each given as role ids, text ids and whether the text is learned."""
    parts, edges, size = [], [], 0
    for role, text, learned in turns:
        parts += [[tokenizer.start], role, [tokenizer.separator], text, [tokenizer.end]]
        first = size + 2 + len(role)
        size = first + len(text) + 1
        if learned:
            edges.append((first, first + len(text)))
    steps = np.zeros(size + 1, np.int8)
    for first, stop in edges:
        steps[first] += 1
        steps[stop] -= 1
    return np.concatenate([np.asarray(part, "<u4") for part in parts]), np.cumsum(steps[:-1]).astype(np.uint8)


def formatted_conversations(conversations: DataFrame, tokenizer_file: str, piece_tokens: int = PIECE_TOKENS) -> DataFrame:
    """Token ids (little-endian 32-bit) and loss mask (a byte for each) of every conversation, in numbered pieces."""
    definition = broadcast_file(conversations.sparkSession, tokenizer_file)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChatTokenizer(definition.value)
        current, piece, size, turns = None, 0, 0, []

        def done() -> pa.RecordBatch:
            ids, mask = assemble(turns, tokenizer)
            return pa.RecordBatch.from_pydict({
                "conv_id": pa.array([current], pa.int64()), "piece": pa.array([piece], pa.int32()),
                "token_ids": pa.array([ids.tobytes()], pa.binary()), "loss_mask": pa.array([mask.tobytes()], pa.binary()),
            })

        for batch in batches:
            for conv_id, role, text, learned in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role_ids", "text_ids", "learned")), strict=True):
                if turns and (conv_id != current or size + len(text) // 4 > piece_tokens):
                    yield done()
                    piece = piece + 1 if conv_id == current else 0
                    turns, size = [], 0
                current = conv_id
                turns.append((np.frombuffer(role, "<u4"), np.frombuffer(text, "<u4"), learned))
                size += len(text) // 4
        if turns:
            yield done()

    turns = encoded_turns(conversations, tokenizer_file)
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role_ids", "text_ids")
    return ordered.mapInArrow(join, PIECE_SCHEMA)


def read_turns(ids: np.ndarray, mask: np.ndarray, tokenizer: ChatTokenizer) -> Iterator[tuple[str, str, str, str]]:
    """Role, text, text under the loss mask and rendered string of each turn, from the tokens alone."""
    starts, middles, ends = (np.flatnonzero(ids == token) for token in (tokenizer.start, tokenizer.separator, tokenizer.end))
    for start, middle, end in zip(starts, middles, ends, strict=True):
        role, text = tokenizer.decode(ids[start + 1 : middle]), tokenizer.decode(ids[middle + 1 : end])
        under = np.flatnonzero(mask[start : end + 1]) + start
        learned = text if len(under) == end - middle - 1 else tokenizer.decode(ids[under])
        yield unescape(role), unescape(text), unescape(learned) if len(under) else "", f"{START}{role}{SEPARATOR}{text}{END}"


def conversation_summaries(pieces: DataFrame, tokenizer_file: str) -> DataFrame:
    """What the formatted conversations hold, read back from their tokens: turns, text under the loss mask, digests.

    ``pieces`` must come straight from ``formatted_conversations``, which keeps a conversation's pieces together in order.
    """
    definition = broadcast_file(pieces.sparkSession, tokenizer_file)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ChatTokenizer(definition.value)
        rows: list[tuple] = []
        current = None

        def row(state: tuple) -> tuple:
            conv_id, turns, texts, learned, *counts = state
            return conv_id, turns, texts.hexdigest(), counts[0], learned.hexdigest(), *counts[1:]

        def flush() -> pa.RecordBatch:
            names = [field.split()[0] for field in SUMMARY_SCHEMA.split(", ")]
            kinds = [pa.string() if name.endswith("sha256") else pa.int64() for name in names]
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names)

        for batch in batches:
            for conv_id, piece, ids, mask in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "piece", "token_ids", "loss_mask")), strict=True):
                if piece == 0:
                    if current:
                        rows.append(row(current))
                    current = (conv_id, 0, hashlib.sha256(), hashlib.sha256(), 0, 0, 0, 0)
                _, turns, texts, learned, loss_chars, chars, n_tokens, n_learned = current
                flags = np.frombuffer(mask, np.uint8)
                for role, text, own, rendered in read_turns(np.frombuffer(ids, "<u4"), flags, tokenizer):
                    turns, loss_chars, chars = turns + 1, loss_chars + len(own), chars + len(rendered)
                    texts.update(f"{role}\n{text}\n".encode())
                    learned.update(own.encode())
                current = (conv_id, turns, texts, learned, loss_chars, chars, n_tokens + len(flags), n_learned + int(flags.sum()))
            if len(rows) >= 1000:
                yield flush()
                rows = []
        if current:
            rows.append(row(current))
        if rows:
            yield flush()

    return pieces.mapInArrow(summarize, SUMMARY_SCHEMA)
