import os
from array import array
from pathlib import Path
from random import Random

import pytest
from sentencepiece import SentencePieceProcessor

from payout_analytics.llm import sentence_pieces
from payout_analytics.llm.batches import tokenizer_path
from tests.llm.rows import ODD_TEXTS, documents, made_up_text

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
TEXTS = [*ODD_TEXTS, *(made_up_text(n, 50) for n in range(5)), "▁ ▁▁a▁b", "<s> </s><unk> <0x0A>", "x²..²", "a" * 20_000, "word\n\n  next", "\x00", "   "]


@pytest.fixture(scope="module")
def model():
    return tokenizer_path("piece_bpe_32k.model")


def plain(model, text):
    library = SentencePieceProcessor(model_file=model)
    ids = library.encode(text or "", add_bos=True, add_eos=True)
    return ids, library.decode(ids)


def test_ids_and_texts_equal_the_library_s(spark, model):
    given = documents(spark, [*TEXTS, TEXTS[5]], ids=[*range(len(TEXTS)), None]).repartition(3)
    rows = sentence_pieces.decode(sentence_pieces.encode(given, model), model).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        text = TEXTS[5 if row.doc_id is None else row.doc_id]
        assert (array("I", row.ids).tolist(), row.text) == plain(model, text), ascii(text)[:60]


def test_random_strings(model):
    library = SentencePieceProcessor(model_file=model)
    encoder = sentence_pieces.ChunkEncoder(Path(model).read_bytes())
    random = Random(2)
    alphabet = [*"  eeeaaatttnnn.,;:'-_()0123456789\n\t\r<>/²³½", "▁", "́", " ", "ß", "é", "İ", "я", "и", "中", "の", "👩", "‍", "ª", "ǅ", "ɐ", "×"]
    texts = ["".join(random.choices(alphabet, k=random.randrange(1, 60))) for _ in range(20_000)]
    for text, ids, expected in zip(texts, encoder(texts), library.encode(texts, add_bos=True, add_eos=True), strict=True):
        assert array("I", ids).tolist() == expected, ascii(text)


def test_forgotten_chunks_are_encoded_again(model, monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED_CHARACTERS", 50)
    encoder = sentence_pieces.ChunkEncoder(Path(model).read_bytes())
    first = [encoder([made_up_text(n, 20)]) for n in range(5)]
    assert first == [encoder([made_up_text(n, 20)]) for n in range(5)]


def test_empty_table(spark, model):
    assert sentence_pieces.decode(sentence_pieces.encode(documents(spark, []), model), model).count() == 0
