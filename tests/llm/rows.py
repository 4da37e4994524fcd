"""Small tables that the tests build; all texts are made up."""

from __future__ import annotations

import random

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(seed: int, words: int, vocabulary: int = 400) -> str:
    chosen = random.Random(seed)
    return " ".join(f"word{chosen.randrange(vocabulary)}" for _ in range(words))


def documents(spark, texts, ids=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    sources = sources or ["web"] * len(texts)
    return spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in zip(ids, texts, sources, strict=True)], DOCUMENT_SCHEMA)


#: Null, empty, blank, long, repeated, and non-ASCII texts.
ODD_TEXTS = [
    None, "", "   \n\t ", "a", "Word " * 30_000, made_up_text(1, 40), made_up_text(1, 40), "Éa öß x  y z\r\n\r\nΣΑΣ ΣΑΣ. ẞ İ", "a<|endoftext|>b <|startoftext|> c",
    "tab\tand  two   spaces \n\n\nthree lines\n", "don't we'll I'M 12345 (x)!? \x1c!\x1c! \x0b \x0c", "中文字符 текст עברית 👩‍👩‍👧 é", "end ", " start", "\n",
]
