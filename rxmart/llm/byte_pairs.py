"""Byte-pair encoding and decoding with a public tokenizer's vocabulary.

Texts are cut into pieces by the tokenizer's split pattern. Within a piece, a segment tree over
the ranks of adjacent pairs holds the lowest rank of each range; its root names the leftmost
best merge, a merge updates three leaves, and encoding ends when the root finds no mergeable
pair. Pieces of similar length are encoded together, one tree per row of an array.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.json"
PIECE = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NO_MERGE = np.iinfo(np.int64).max
CACHED_PIECES = 500_000
CHARACTERS = 2_000_000
ROWS = 1000  # texts whose ids are handed on together
CELLS = 1 << 19  # of the trees that are built at once


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file, and its byte.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, get the
    characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Piece(NamedTuple):
    """An encoded piece of text: its ids, the ids as decimal text, and the bytes that they decode to."""

    ids: tuple[int, ...]
    listed: str
    decoded: bytes


class BytePairCodec:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        as_byte = byte_characters()
        vocabulary = content["model"]["vocab"]
        self.token_bytes = {i: bytes(as_byte[c] for c in token) for token, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.token_bytes |= {i: text.encode() for text, i in self.special.items()}
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.byte_ids = np.zeros(256, np.int64)
        for character, byte in as_byte.items():
            self.byte_ids[byte] = vocabulary[character]
        pairs = [p if isinstance(p, list) else p.split(" ") for p in content["model"]["merges"]]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.pair_keys = keys[order]
        self.pair_ranks = order.astype(np.int64)
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        self.pieces: dict[str, Piece] = {}

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of ids, NO_MERGE where there is none; ids below 0 never merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where((self.pair_keys[at] == keys) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_MERGE)

    def encode_pieces(self, pieces: list[str]) -> None:
        """Add the ids of new pieces to the cache."""
        raw = sorted(((p.encode("utf-8", "replace"), p) for p in pieces), key=lambda x: len(x[0]))
        at = 0
        while at < len(raw):
            width = 1 << max(1, (len(raw[at][0]) - 1).bit_length())
            rows = 1
            while rows < max(1, CELLS // width) and at + rows < len(raw) and len(raw[at + rows][0]) <= width:
                rows += 1
            group = raw[at:at + rows]
            for (_, piece), ids in zip(group, self._merge([b for b, _ in group], width)):
                self._keep(piece, ids)
            at += rows

    def _keep(self, piece: str, ids: tuple[int, ...]) -> None:
        self.pieces[piece] = Piece(ids, ",".join(map(str, ids)), b"".join(map(self.token_bytes.__getitem__, ids)))

    def _merge(self, rows: list[bytes], width: int) -> Iterator[tuple[int, ...]]:
        count = len(rows)
        sizes = np.array([len(r) for r in rows])
        ids = np.full((count, width + 1), -1, np.int64)
        ids[:, :width][np.arange(width) < sizes[:, None]] = self.byte_ids[np.frombuffer(b"".join(rows), np.uint8)]
        following = np.tile(np.arange(1, width + 2), (count, 1))  # the next symbol that is still there
        previous = np.tile(np.arange(-1, width), (count, 1))
        tree = np.full((count, 2 * width), NO_MERGE)
        tree[:, width:] = self.ranks(ids[:, :-1], ids[:, 1:])
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        row = np.flatnonzero(tree[:, 1] != NO_MERGE)
        while len(row):
            best = tree[row, 1]
            node = np.ones(len(row), np.int64)
            while node[0] < width:  # walk down to the leftmost leaf with the root's rank
                node = 2 * node + (tree[row, 2 * node] != best)
            left = node - width
            right = following[row, left]
            after = following[row, right]
            ids[row, left] = self.merged[best]
            ids[row, right] = -1
            following[row, left] = after
            inside = after <= width
            previous[row[inside], after[inside]] = left[inside]
            before = previous[row, left]
            self._update(tree, row, right, np.full(len(row), NO_MERGE))
            self._update(tree, row, left, self.ranks(ids[row, left], ids[row, np.minimum(after, width)]))
            some = before >= 0
            self._update(tree, row[some], before[some], self.ranks(ids[row[some], before[some]], ids[row[some], left[some]]))
            row = row[tree[row, 1] != NO_MERGE]
        for symbols in ids:
            yield tuple(symbols[symbols >= 0].tolist())

    @staticmethod
    def _update(tree: np.ndarray, row: np.ndarray, leaf: np.ndarray, rank: np.ndarray) -> None:
        if not len(row):
            return
        node = leaf + tree.shape[1] // 2
        tree[row, node] = rank
        while node[0] > 1:
            node = node // 2
            tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])

    def encode(self, texts: Iterable[str | None]) -> Iterator[list[int]]:
        """Token ids of each text; null counts as empty. A special token's string becomes that token."""
        for pieces in self.encoded_pieces(texts):
            yield [i for piece in pieces for i in piece.ids]

    def encoded_pieces(self, texts: Iterable[str | None]) -> Iterator[list[Piece]]:
        """The encoded pieces of each text.

        Texts are taken CHARACTERS at a time, so that their new pieces are encoded together.
        """
        waiting, size = [], 0
        for text in texts:
            waiting.append(self._cut(text or ""))
            size += len(text or "")
            if size >= CHARACTERS:
                yield from self._encode_cut(waiting)
                waiting, size = [], 0
        yield from self._encode_cut(waiting)

    def _cut(self, text: str) -> list[str]:
        if self.split_special is None or not any(s in text for s in self.special):
            return PIECE.findall(text)
        return list(chain.from_iterable(
            [part] if part in self.special else PIECE.findall(part) for part in self.split_special.split(text)))

    def _encode_cut(self, texts: list[list[str]]) -> Iterator[list[Piece]]:
        if len(self.pieces) > CACHED_PIECES:
            self.pieces.clear()
        for special, i in self.special.items():
            self._keep(special, (i,))
        self.encode_pieces(list(set(chain.from_iterable(texts)).difference(self.pieces)))
        for pieces in texts:
            yield list(map(self.pieces.__getitem__, pieces))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that are not valid UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    """The codec of a vocabulary file, loaded once per process."""
    return BytePairCodec(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default in the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encoded(text: Column, path: str) -> Column:
    """Token ids of a text column, and whether they decode to the text; null counts as empty.

    Both come from one pass, so a task needs one Python worker and one vocabulary. Ids are
    handed on ROWS texts at a time.
    """

    @F.pandas_udf("ids array<int>, intact boolean")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = codec(path)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                texts = batch.iloc[at:at + ROWS]
                ids, intact = [], []
                for text, found in zip(texts, bpe.encode(texts)):
                    ids.append(np.array(found, np.int32))
                    intact.append(bpe.decode(found) == (text or ""))
                yield pd.DataFrame({"ids": pd.Series(ids, dtype="object"), "intact": pd.Series(intact, dtype="bool")})
                if len(bpe.pieces) > CACHED_PIECES // 4:  # ids of whole texts need the room
                    bpe.pieces.clear()
        bpe.pieces.clear()

    return encode(text)


def decoded(ids: Column, path: str) -> Column:
    """Texts of an array<int> column of token ids; null counts as no tokens."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([codec(path).decode(i.tolist() if i is not None else ()) for i in batch], dtype="object")

    return decode(ids)


def round_trip(text: Column, path: str) -> Column:
    """Number of tokens, and digests of the ids and of the text they decode to.

    Encodes and decodes in one pass, so the ids of a large corpus never leave the task.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = codec(path)
        for batch in batches:
            rows = []
            for pieces in bpe.encoded_pieces(batch):
                ids, listed, decoded = zip(*pieces) if pieces else ((), (), ())
                text = b"".join(decoded).decode("utf-8", "replace")
                rows.append((sum(map(len, ids)), hashlib.sha256(",".join(listed).encode()).hexdigest(),
                             hashlib.sha256(text.encode("utf-8")).hexdigest()))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return digest(text)
