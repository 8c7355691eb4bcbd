"""Token ids of whole texts by a tokenizer file, encoding each word once.

Subword tokenizers treat most words on their own, and words repeat. Texts are
cut only where the tokenizer itself always starts a new token, so joining the
parts' ids gives exactly the ids of the whole text.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable

import numpy as np

# Unicode white space, as tokenizer patterns read \\s.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# A plain word: letters of Western European alphabets, or ASCII marks except the apostrophe,
# which some patterns join to the letters after it.
LETTERS, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", "!-&(-/:-@\\[-`{-~"
DIGITS = "0-9"
# Words kept at a time; longer ones, which hardly repeat, are not kept.
CACHED_WORDS, CACHED_PARTS = 400_000, 150_000
LONGEST_KEPT = 64


class Recent(dict):
    """Values of keys seen lately, made on demand.

    A full generation of ``limit`` keys replaces the one before it, so memory
    stays bounded and frequent keys stay known.
    """

    def __init__(self, make: Callable[[str], bytes], limit: int):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) > LONGEST_KEPT:
            return value
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class WordEncoder:
    """Encodes texts with a ``tokenizers`` file, keeping the ids of words it has seen lately.

    Ids are packed little-endian unsigned 32-bit integers, the same that the
    library gives for the whole text: a special token's name inside a text
    becomes that token.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words = Recent(lambda word: self._word(" " + word), CACHED_WORDS)  # words that follow a space
        self.parts = Recent(self._part, CACHED_PARTS)
        # A space that belongs to no longer run and has a word after it starts a new part.
        self.odd_space = re.compile(f" (?=[{SPACE}]|$)")
        self.simple = re.compile(f" ?[{LETTERS}{MARKS}{DIGITS}]+(?:\n[{LETTERS}{MARKS}{DIGITS}]+)*")
        self.part = re.compile(f" ?(?:[{LETTERS}]+|[{MARKS}]+|[{DIGITS}]+)|\n")
        self.letters = re.compile(f" ?[{LETTERS}]+")
        # Byte-level vocabularies write each byte as one visible character.
        visible = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xA0, 0xAD)]
        hidden = [b for b in range(256) if b not in visible]
        self.visible = {b: 256 + i for i, b in enumerate(hidden)}
        self.space = chr(self.visible[0x20])
        self.lower = self._encode(["A"]) == self._encode(["a"])
        self.drops_space = self._encode([" a"]) == self._encode(["a"])
        probes = ["a", " the", "Été", " straße", "ÀÖØöÿ", " Zug", "hello", " EAU"]
        self.direct = [self._letters(p) for p in probes] == self._encode(probes)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _letters(self, word: str) -> bytes:
        """Ids of letters alone: one token run, for which the vocabulary's model can be asked directly."""
        word = word.lower() if self.lower else word
        word = word.lstrip(" ") if self.drops_space else word
        if word.isascii():
            word = word.replace(" ", self.space)
        else:
            word = word.encode().decode("latin-1").translate(self.visible)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(word)]).tobytes()

    def _part(self, part: str) -> bytes:
        if self.direct and self.letters.fullmatch(part):
            return part[0] == " " and self.words.get(part[1:]) or self._letters(part)
        return self._encode([part])[0]

    def _word(self, word: str) -> bytes:
        if self.direct and self.letters.fullmatch(word):
            return self._letters(word)
        if self.simple.fullmatch(word):
            return b"".join([self.parts[p] for p in self.part.findall(word)])
        return self._encode([word])[0]

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text; none are added around it."""
        if self.odd_space.search(text) or any(name in text for name in self.names):
            return self._encode([text])[0]
        first, *words = text.split(" ")
        return b"".join([self._word(first), *map(self.words.__getitem__, words)])
