"""Exact tokenization by parts that recur, so each distinct part is encoded once per worker.

A text is cut before every run of spaces, tabs and line ends.  None of the supported
tokenizers joins characters over such a cut: a space belongs to the word behind it, and
the tokens of a part don't depend on its neighbours.  Rare white space of other kinds
could join over a cut, so texts that have it are encoded whole.  A tokenizer that drops all
white space and letter case needs neither in its parts, so more of them are the same.  Added
tokens such as "<|endoftext|>" are told by their letter case, so texts that have one in any
case keep theirs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

from tokenizers import Tokenizer

_UNIT = re.compile(r"[ \n\t\r]*[^ \n\t\r]+|[ \n\t\r]+")
_OTHER_SPACE = re.compile(r"[^\S \n\t\r]")

# White space for Python's split() only.
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
# Marks that are never joined with a Latin letter before them, unless its lower case ends in a combining mark,
# as that of U+0130 does.  Special tokens don't end with them.
_MARKS = ".,;:!?*#$%&"
_LAST_LATIN = "\u024f"

# Byte-level vocabularies write bytes as letters.  Of those in Latin letters, 0x80 to 0xA0 and 0xAD have stand-ins.
_BYTE_LETTERS = {byte: 290 + n for n, byte in enumerate([*range(0x80, 0xA1), 0xAD])}

# Parts that a worker remembers at most; beyond that it starts anew.
REMEMBERED_PARTS = 800_000


class UnitEncoder:
    """What ``value`` makes of the token ids of each part of a text, remembered by part.

    Values of parts must add up to the value of the text.  ``frequent`` holds parts known
    beforehand; ``words_only`` says that the tokenizer drops white space and letter case.
    """

    def __init__(self, definition: str, value: Callable[[list[int]], object], frequent: dict[str, object] | None = None, words_only: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already has a task for each core
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.value, self.frequent, self.words_only = value, frequent or {}, words_only
        self.seen = dict(self.frequent)

    def encode(self, parts: list[str]) -> list[object]:
        return [self.value(found.ids) for found in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)]

    def _cut(self, text: str) -> list[str]:
        if not self.words_only:
            return [text] if _OTHER_SPACE.search(text) else _UNIT.findall(text)
        if any(separator in text for separator in _SEPARATORS):
            return [text]
        lower = text.lower() if text.isascii() else text
        return (text if any(token in lower for token in self.added) else lower).split()

    def _learn(self, parts: set[str]) -> None:
        seen, bare = self.seen, ((part, part.rstrip(_MARKS)) for part in parts if part[-1] in _MARKS)
        marked = {part: (word, part[len(word) :]) for part, word in bare if word and word[-1] <= _LAST_LATIN and word[-1].lower().isalpha()}
        plain = parts.difference(marked).union({piece for pieces in marked.values() for piece in pieces}.difference(seen))
        if self.words_only:  # a word of Latin letters is one piece already, which saves preparing it
            tokenize, value = self.tokenizer.model.tokenize, self.value
            words = [part for part in plain if part.isalpha() and max(part) <= "\xff"]
            spelled = ((word, word.lower() if word.isascii() else word.lower().encode().decode("latin-1").translate(_BYTE_LETTERS)) for word in words)
            seen.update((word, value([token.id for token in tokenize(letters)])) for word, letters in spelled)
            plain.difference_update(words)
        plain = list(plain)
        seen.update(zip(plain, self.encode(plain), strict=True))
        seen.update((part, seen[word] + seen[marks]) for part, (word, marks) in marked.items())

    def __call__(self, texts: list[str]) -> list[Iterator[object]]:
        """The values of each text's parts, in order."""
        cut = [self._cut(text) for text in texts]
        if len(self.seen) > REMEMBERED_PARTS:
            self.seen = dict(self.frequent)
        # Unlike "-" with the keys, difference() doesn't walk through all that is remembered.
        self._learn(set().union(*cut).difference(self.seen))
        look = self.seen.__getitem__
        return [map(look, parts) for parts in cut]
