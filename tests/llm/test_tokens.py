import os
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from payout_analytics.llm import token_counts, token_shards
from payout_analytics.llm.batches import tokenizer_path
from payout_analytics.llm.token_units import UnitEncoder
from payout_analytics.llm.wavelet import WaveletMatrix
from payout_analytics.session import run_dir
from tests.llm.rows import ODD_TEXTS, documents, made_up_text

TEXTS = [*ODD_TEXTS, *(made_up_text(n, 50) for n in range(5)), "".join(chr(c) + "a" + chr(c) + " " for c in range(1, 0x3000) if not 0xD800 <= c < 0xE000)]
pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_counts_equal_the_library(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    rows = token_counts.token_counts(documents(spark, TEXTS), path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        expected = len(plain.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), expected, expected > 1024), text[:40]


def test_shards_hold_what_the_library_encodes(spark):
    path, folder = tokenizer_path("word_bpe_49k.json"), run_dir(spark, "test-shards")
    plain = Tokenizer.from_file(path)
    token_shards.write_shards(documents(spark, TEXTS, ids=[3 * n for n in range(len(TEXTS))]).repartition(5), path, folder, shard_tokens=500)
    shards = token_shards.read_shards(spark, folder)
    rows = sorted(token_shards.shard_documents(shards).collect())
    start = 0
    assert len(rows) == len(TEXTS)
    for row, text in zip(rows, TEXTS, strict=True):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), (text or "")[:40]
        start += len(ids)
    assert shards.count() > 1


def test_shards_keep_the_given_order_and_find_tokens(spark):
    path, folder = tokenizer_path("word_bpe_49k.json"), run_dir(spark, "test-shards")
    ids = [5, 3, 9, 1, 7, 2]
    texts = ["one two one", "two", None, "one", "three one", "two one two"]
    token_shards.write_shards(documents(spark, texts, ids=ids).coalesce(1), path, folder, shard_tokens=4, by_id=False)
    shards = token_shards.read_shards(spark, folder)
    assert [r.doc_id for r in token_shards.shard_documents(shards).orderBy("start").collect()] == ids
    plain = Tokenizer.from_file(path)
    one, corpus, expected = plain.encode("one", add_special_tokens=False).ids[0], 0, []
    for doc_id, text in zip(ids, texts, strict=True):
        found = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [(doc_id, corpus + n, n) for n, token in enumerate(found) if token == one]
        corpus += len(found)
    assert sorted(tuple(r) for r in token_shards.token_places(shards, one).collect()) == sorted(expected)
    assert shards.count() > 2


def test_special_tokens_in_other_letter_case_are_plain_text():
    path = tokenizer_path("word_bpe_49k.json")
    plain, encoder = Tokenizer.from_file(path), UnitEncoder(Path(path).read_text(encoding="utf-8"), list, words_only=True)
    texts = ["<|ENDOFTEXT|>", "A <|EndOfText|> b<|STARTOFTEXT|>. C", "<|endoftext|>", "Up <|endoftext|> and <|ENDOFTEXT|>"]
    for text, parts in zip(texts, encoder(texts), strict=True):
        assert [token for part in parts for token in part] == plain.encode(text, add_special_tokens=False).ids, text


@pytest.mark.parametrize("name, words_only", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_letters_before_marks_and_mixed_strings(name, words_only):
    path = tokenizer_path(name)
    plain, encoder = Tokenizer.from_file(path), UnitEncoder(Path(path).read_text(encoding="utf-8"), list, words_only=words_only)
    letters = [chr(c) for c in range(0x250) if chr(c).isalpha()]
    texts = [f"{word}{letter}{mark}" for letter in letters for mark in ".,;:!?*#$%&" for word in ("", "Ab")] + ["ANKARA BELEDİYESİ.", "İ!", "Ié.? Éİ.İ."]
    random = Random(5)
    alphabet = [*letters, *" .,;:!?*#$%&'-_0123456789\n\t", "\u0307", "\u0301", "\u00a0", "ß", "İ", "Σ", "я", "中", "👩", "\u200d"]
    texts += ["".join(random.choices(alphabet, k=random.randrange(1, 40))) for _ in range(20_000)]
    expected = plain.encode_batch(texts, add_special_tokens=False)
    for text, parts, found in zip(texts, encoder(texts), expected, strict=True):
        assert [token for part in parts for token in part] == found.ids, ascii(text)


def test_empty_table_gives_no_shards(spark):
    folder = run_dir(spark, "test-shards")
    token_shards.write_shards(documents(spark, []), tokenizer_path("word_bpe_49k.json"), folder)
    assert token_shards.shard_documents(token_shards.read_shards(spark, folder)).count() == 0


@pytest.mark.parametrize("values", [[], [0], [0, 0, 0], [5, 1, 5, 0, 2, 5, 7, 1], np.random.default_rng(1).integers(0, 1000, 3000).tolist()])
def test_wavelet_matrix_round_trip_and_search(values):
    built = WaveletMatrix.build(np.array(values, np.uint32))
    matrix = WaveletMatrix.from_bytes(len(values), built.to_bytes())
    assert matrix.values().tolist() == values
    for at in range(0, len(values), 37):
        assert matrix.access(at) == values[at]
        assert matrix.count(values[at], at) == values[:at].count(values[at])
        assert matrix.locate(values[at], values[:at].count(values[at])) == at
    assert matrix.count(2000) == 0
