"""Token ids of whole texts, with a cache of known words in front of the tokenizer.

Both supported kinds of tokenizer (byte-level and word-end BPE) start a new
piece at a space before a visible character, at a line break between visible
characters, and where a letter is followed by sentence punctuation.  The ids of
these parts are therefore the ids of the whole, and most parts were seen before.
"""

from __future__ import annotations

import re
from array import array
from functools import cached_property

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: Parts kept per Python worker, about 300 MB.
KNOWN_PARTS = 1_500_000

#: Blanks between words other than one space or one line break; and the character that marks parts.
ODD_BLANKS = ["\0", "  ", " \n", "\n ", "\n\n", *(chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \n")]
_BEFORE_WORD = re.compile(r"(?= \S)")
_SENTENCE_MARKS = ".,;:!?"


class _ByteLetters(dict):
    """The letters that stand for a character's bytes in a byte-level vocabulary."""

    _split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, character: str) -> str:
        self[character] = letters = self._split.pre_tokenize_str(character)[0][0]
        return letters


class CachingEncoder(dict):
    """Maps a part of a text to its ids, as little-endian bytes of ``width``.

    A part counts as ordinary text, also where it spells a special token; ``ids``
    gives such strings the special token's id, as the tokenizer does by itself.
    """

    def __init__(self, path: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._path = path
        self._marks = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._model, self._letters = self._tokenizer.model, _ByteLetters()
        self._normalize = self._tokenizer.normalizer.normalize_str if self._tokenizer.normalizer else str
        self._keeps_space = bool(self._tokenizer.encode(" ", add_special_tokens=False).ids)
        self.width = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    @cached_property
    def _marked(self) -> Tokenizer:
        """The tokenizer that knows special tokens; few texts hold any, so it takes up no memory until one does."""
        return Tokenizer.from_file(self._path)

    def vocabulary(self) -> dict[str, int]:
        return self._tokenizer.get_vocab()

    def __missing__(self, part: str) -> bytes:
        word = part.rstrip(_SENTENCE_MARKS)
        if word != part and word[-1:].isalpha() and word[-1] != "İ":  # whose lower case ends with a mark that joins what follows
            ids = self[word] + self[part[len(word) :]]
        else:
            ids = array(self.width.char, self._piece_ids(part)).tobytes()
        if len(part) < 64:
            self[part] = ids
        return ids

    def _piece_ids(self, part: str) -> list[int]:
        word = part.removeprefix(" ")
        # A word of letters alone is one piece, which the model takes without the costly steps before it.
        if word.isalpha() and (word := self._normalize(word)).isalpha():
            piece = " " + word if self._keeps_space and part[0] == " " else word
            return [t.id for t in self._model.tokenize("".join([self._letters[c] for c in piece]))]
        return self._tokenizer.encode(part, add_special_tokens=False).ids

    def ids(self, text: str | None) -> np.ndarray:
        """Ids of a whole text; none for a null or empty one."""
        if not text:
            return np.empty(0, self.width)
        if any(map(text.__contains__, self._marks)):
            return np.array(self._marked.encode(text, add_special_tokens=False).ids, self.width)
        if text[0].isspace() or text[-1].isspace() or any(map(text.__contains__, ODD_BLANKS)):
            parts = _BEFORE_WORD.split(text)
        else:
            parts = text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0")
        if len(self) > KNOWN_PARTS:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, parts)), self.width)


_encoders: dict[str, CachingEncoder] = {}


def encoder(path: str) -> CachingEncoder:
    """This process's encoder for a tokenizer file; workers reuse it from task to task."""
    if path not in _encoders:
        _encoders[path] = CachingEncoder(path)
    return _encoders[path]
