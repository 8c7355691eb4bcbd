"""SentencePiece encoding and decoding over a trie of marked words.

Texts become words that begin with their spaces, marked as ``▁``. The distinct
words of a batch are sorted, which lays out their trie depth first, and are
encoded from left to right: every prefix keeps its best path's last piece, and
words with a common prefix share those states.

A path's quality follows the model's kind. The models read here rank merges
(byte-pair encoding), so the best path to a prefix is not the one with the
largest sum of scores but the one whose neighbouring pieces the merges would
leave apart; exactly one such path exists for every prefix.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.workers import per_worker, text_slices

MARK = "▁"
CACHED_WORDS, CACHED_PAIRS = 150_000, 250_000
# Texts whose new words are encoded together; the more they are, the more prefixes they share.
BATCH_BYTES = 16 << 20


def _processor(path: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path)


class PieceDecoder:
    """Turns piece ids of a SentencePiece model file into text."""

    def __init__(self, path: str):
        model = _processor(path)
        self.names = [model.id_to_piece(i) for i in range(len(model))]
        self.byte_of = {i: int(self.names[i][3:5], 16) for i in range(len(model)) if model.is_byte(i)}
        self.special = {i for i in range(len(model)) if model.is_control(i)}

    def decode(self, ids: bytes) -> str:
        """The text of packed ids. Marks become spaces; bytes that are not UTF-8 become replacement characters."""
        out, held = [], bytearray()
        for i in np.frombuffer(ids, dtype="<u4").tolist():
            if i in self.byte_of:
                held.append(self.byte_of[i])
                continue
            if held:
                out.append(held.decode("utf-8", "replace"))
                held.clear()
            if i not in self.special:
                out.append(self.names[i])
        return "".join([*out, held.decode("utf-8", "replace")]).replace(MARK, " ")[1:]


class PieceEncoder:
    """Encodes texts with the pieces of a SentencePiece byte-pair model file."""

    def __init__(self, path: str):
        model = _processor(path)
        names = [model.id_to_piece(i) for i in range(len(model))]
        plain = [i for i in range(len(model)) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {names[i]: i for i in plain}
        self.scores = {names[i]: model.get_score(i) for i in plain}
        self.bytes = {int(names[i][3:5], 16): i for i in range(len(model)) if model.is_byte(i)}
        self.longest: dict[str, int] = {}  # length of the longest piece by last character
        for piece in self.ids:
            self.longest[piece[-1]] = max(self.longest.get(piece[-1], 0), len(piece))
        # Characters that no piece has side by side are always encoded apart.
        self.adjacent = {p[i:i + 2] for p in self.ids for i in range(len(p) - 1)}
        self.word = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}

    def _merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-ranked neighbours first."""
        parts = list(text)
        while True:
            ranked = [(-self.scores[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
            if not ranked:
                return parts
            i = min(ranked)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]

    def _apart(self, a: str, b: str) -> bool:
        known = self.pairs.get((a, b))
        if known is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            known = self.pairs[a, b] = a[-1] + b[0] not in self.adjacent or self._merged(a + b) == [a, b]
        return known

    def _traverse(self, texts: list[str]) -> Iterator[tuple[str, list[str]]]:
        """Pieces of sorted texts; ``last[i]`` ends the best path to the first i characters."""
        before, last = "", [""]
        for text in texts:
            shared = len(os.path.commonprefix((before, text)))
            del last[shared + 1:]
            for end in range(shared + 1, len(text) + 1):
                for n in range(min(self.longest.get(text[end - 1], 1), end), 0, -1):
                    piece = text[end - n:end]
                    if (n == 1 or piece in self.ids) and (n == end or self._apart(last[end - n], piece)):
                        last.append(piece)
                        break
            pieces, end = [], len(text)
            while end:
                pieces.append(last[end])
                end -= len(last[end])
            yield text, pieces[::-1]
            before = text

    def _packed(self, pieces: list[str]) -> bytes:
        ids = []
        for piece in pieces:
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        return np.array(ids, dtype="<u4").tobytes()

    def _split(self, word: str) -> list[str]:
        cuts = [i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.adjacent]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)])]

    def _words(self, text: str) -> list[str]:
        """The words of a text, each without the mark that it begins with."""
        if "  " in text or MARK in text or text[:1] == " " or text[-1:] == " ":
            return [w[1:] for w in self.word.findall(MARK + text.replace(" ", MARK))]
        return text.split(" ") if text else []

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids (little-endian unsigned 32-bit) of each text."""
        if len(self.words) > CACHED_WORDS:  # the words of the generation before stay within reach
            self.words, self.older = {}, self.words
        unseen = set()
        for text in texts:  # texts are cut into words twice, as all their words at once take many times the texts' size
            unseen.update(self._words(text))
        unseen -= self.words.keys()
        self.words.update({w: self.older[w] for w in unseen & self.older.keys()})
        new = {w: self._split(MARK + w) for w in unseen - self.older.keys()}
        parts = {text: self._packed(pieces) for text, pieces in self._traverse(sorted({p for ps in new.values() for p in ps}))}
        self.words.update({w: b"".join([parts[p] for p in ps]) for w, ps in new.items()})
        return [b"".join(map(self.words.__getitem__, self._words(text))) for text in texts]


def _model(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Replaces ``text`` by ``ids``, its packed piece ids (little-endian unsigned 32-bit).

    ``model`` is a SentencePiece byte-pair model that every machine has, by
    default ``piece_bpe_32k.model`` in TOKENIZER_DIR. Null and empty texts
    have no ids. Texts of any length are encoded whole, repeated rows each, and an
    empty table gives no rows. Other columns stay; an earlier column ``ids`` is replaced.
    """
    path = _model(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = per_worker(f"piece encoder {path}", lambda: PieceEncoder(path))
        for part in text_slices(batches, limit=BATCH_BYTES):
            at = part.schema.get_field_index("text")
            ids = pa.array(coder.encode([t or "" for t in part.column(at).to_pylist()]), pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns[:at], *part.columns[at + 1:], ids],
                                             [n for n in part.schema.names if n != "text"] + ["ids"])
    docs = docs.drop("ids")
    schema = docs.drop("text").withColumn("ids", F.lit(b"")).schema
    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Adds ``text``, decoded from ``ids``; other columns stay, an earlier ``text`` is replaced.

    Restores every text that ``encode`` has read, but for the character ``▁``,
    which the model cannot tell from a space.
    """
    path = _model(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = per_worker(f"piece decoder {path}", lambda: PieceDecoder(path))
        for part in text_slices(batches, "ids"):
            texts = [coder.decode(ids or b"") for ids in part.column(part.schema.get_field_index("ids")).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])
    docs = docs.drop("text")
    return docs.mapInArrow(run, docs.withColumn("text", F.lit("")).schema)
