"""Token ids of whole texts under a lower-casing word vocabulary, fast enough for a whole corpus.

White space never lies inside a token of such a vocabulary, so a text's ids are those of its
white-space-separated parts in a row. Parts repeat a lot: each Python worker remembers the ids of
recent ones and only asks the tokenizer for new ones.
"""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer

from dailygrid.llm.worker_memory import remembered

REMEMBERED = 500_000
# Control characters at which only Python splits, letters that only Python lower-cases by context or
# to two letters, and the start of special tokens, which are found before lower-casing.
_UNUSUAL = re.compile("[\x1c-\x1f\u03a3\u0130]|<\\|")
# A full stop or comma before white space is a token of its own unless other punctuation precedes it.
_JOINED_PUNCTUATION = re.compile(r"(?:[^\w\s]|_)[.,]\s")
_PUNCTUATION = ".,!?;:"


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and the others from code point 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class TextTokenizer:
    """Texts to ids, as little-endian unsigned 32-bit values, without added special tokens."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.whole = Tokenizer.from_file(path)
        self.model, self.letters, self.remembered = self.whole.model, _byte_letters(), remembered
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        if _UNUSUAL.search(text):
            return self._encoded(text)
        text = text.lower()
        if not _JOINED_PUNCTUATION.search(text):
            text = text.replace(", ", " , ").replace(". ", " . ").replace(".\n", " . ")
        parts, recent = text.split(), self.recent
        try:
            return b"".join([recent[part] for part in parts])
        except KeyError:
            return b"".join([recent[part] if part in recent else self._part(part) for part in parts])

    def _part(self, part: str) -> bytes:
        """The ids of a part that isn't among the recent ones, which it joins."""
        found = self.older.get(part)
        if found is None:
            core = part.rstrip(_PUNCTUATION)
            if core and core != part and core.isalpha():
                found = (self.recent.get(core) or self._part(core)) + self._part(part[len(core) :])
            elif part.isalpha() and max(part) < "ɐ":
                spelled = part.lower().encode().decode("latin-1").translate(self.letters)
                found = np.array([t.id for t in self.model.tokenize(spelled)], "<u4").tobytes()
            else:
                found = self._encoded(part)
        if len(part) < 64:
            if len(self.recent) >= self.remembered:
                self.older, self.recent = self.recent, {}
                # Callers hold on to the old dictionary until their text is done, so both stay right.
            self.recent[part] = found
        return found

    def _encoded(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def text_tokenizer(path: str, parts: int = REMEMBERED) -> TextTokenizer:
    """The worker's tokenizer, with the parts it has seen: `parts` recent ones and as many older ones."""
    return remembered(("tokenizer", path, parts), lambda: TextTokenizer(path, parts))
