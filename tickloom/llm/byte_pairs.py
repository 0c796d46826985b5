"""Byte-level BPE encoding and decoding with a given vocabulary.

Distinct pieces of a batch are encoded together: pieces of similar length form a
padded matrix of token ids, one piece a row. In every round each row merges its
leftmost pair of lowest rank; pair ranks come from an open-addressing hash table,
and rows without a pair left leave the matrix. Pieces too long for a matrix go
through a heap of pairs, which gives the same ids in n log n steps.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How a text is cut into pieces before merging: contractions, words, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_NONE = np.iinfo(np.int64).max
_WIDEST = 512
_CACHED_PIECES = 300_000
_MIX = np.uint64(0x9E3779B97F4A7C15)


class BytePairs:
    """Encoder and decoder for the ranks of one ``.tiktoken`` file, given as its bytes."""

    def __init__(self, rank_file: bytes):
        pairs = (line.split() for line in rank_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        merged = {
            (self.ranks[t[:i]] << 32) | self.ranks[t[i:]]: rank
            for t, rank in self.ranks.items()
            for i in range(1, len(t))
            if t[:i] in self.ranks and t[i:] in self.ranks
        }
        self._fill_table(np.array(list(merged), np.int64), np.array(list(merged.values()), np.int64))
        self.known: dict[str, bytes] = {}

    def _fill_table(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        bits = max(4, int(len(keys) * 4).bit_length())
        self._shift = np.uint64(64 - bits)
        self._last = (1 << bits) - 1
        self._keys = np.full(1 << bits, -1, np.int64)
        self._ranks = np.full(1 << bits, _NONE, np.int64)
        slot = self._slot(keys)
        while len(keys):
            free = self._keys[slot] == -1
            self._keys[slot[free]] = keys[free]
            placed = self._keys[slot] == keys
            self._ranks[slot[placed]] = ranks[placed]
            keys, ranks, slot = keys[~placed], ranks[~placed], (slot[~placed] + 1) & self._last

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * _MIX) >> self._shift).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merged pair, or the largest integer where the pair does not merge."""
        keys = ((left << 32) | right).ravel()
        out = np.full(len(keys), _NONE, np.int64)
        at, slot = np.arange(len(keys)), self._slot(keys)
        while len(at):
            found = self._keys[slot]
            hit = found == keys[at]
            out[at[hit]] = self._ranks[slot[hit]]
            on = ~hit & (found != -1)
            at, slot = at[on], (slot[on] + 1) & self._last
        return out.reshape(left.shape)

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece, as packed little-endian 32-bit integers."""
        size = np.array([len(p) for p in pieces])
        width = int(size.max())
        ids = np.zeros((len(pieces), width), np.int64)
        inside = np.arange(width) < size[:, None]
        ids[inside] = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)]
        rank = np.where(inside[:, 1:], self.pair_ranks(ids[:, :-1], ids[:, 1:]), _NONE)
        row, out = np.arange(len(pieces)), [b""] * len(pieces)
        while len(row):
            at = rank.argmin(axis=1) if rank.shape[1] else np.zeros(len(row), np.int64)
            best = rank[np.arange(len(row)), at] if rank.shape[1] else np.full(len(row), _NONE)
            done = best == _NONE
            for r, n, tokens in zip(row[done], size[done], ids[done].astype("<u4"), strict=True):
                out[r] = tokens[:n].tobytes()
            on = ~done
            row, at, best, size = row[on], at[on], best[on], size[on] - 1
            if not len(row):
                break
            width = int(size.max())
            lines = np.arange(len(row))
            # Close the gap after each merged pair; ranks move along and only its two neighbours change.
            source = np.arange(width) + (np.arange(width) > at[:, None])
            ids = np.take_along_axis(ids[on], source, axis=1)
            ids[lines, at] = best
            rank = np.take_along_axis(np.pad(rank[on], ((0, 0), (0, 1)), constant_values=_NONE), source, axis=1)[:, : width - 1]
            for left in (at - 1, at):
                ok = (left >= 0) & (left + 1 < size)
                rank[lines[ok], left[ok]] = self.pair_ranks(ids[lines[ok], left[ok]], ids[lines[ok], left[ok] + 1])
                last = (left == size - 1) & (left < rank.shape[1])
                rank[lines[last], left[last]] = _NONE
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, with a heap of pairs over a linked list."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)]
        first = self.pair_ranks(ids[:-1], ids[1:])
        heap = [(int(first[i]), int(i)) for i in np.flatnonzero(first != _NONE)]
        heapq.heapify(heap)
        ids = ids.tolist()
        n = len(ids)
        after, before, pair = list(range(1, n + 1)), list(range(-1, n - 1)), [*first.tolist(), _NONE]

        def renew(i: int) -> None:
            merged = self.ranks.get(self.tokens[ids[i]] + self.tokens[ids[after[i]]]) if after[i] < n else None
            pair[i] = _NONE if merged is None else merged
            if merged is not None:
                heapq.heappush(heap, (merged, i))

        while heap:
            rank, i = heapq.heappop(heap)
            if ids[i] < 0 or pair[i] != rank:
                continue
            gone = after[i]
            ids[i], ids[gone], pair[gone] = rank, -1, _NONE
            after[i] = after[gone]
            if after[i] < n:
                before[after[i]] = i
            renew(i)
            if before[i] >= 0:
                renew(before[i])
        return np.array([t for t in ids if t >= 0], "<u4").tobytes()

    def learn(self, pieces: set[str]) -> None:
        """Encode pieces not met before."""
        if len(self.known) > _CACHED_PIECES:
            self.known = {}
            new = pieces
        else:
            new = pieces - self.known.keys()
        by_width: dict[int, list[str]] = {}
        for piece in new:
            raw = piece.encode()
            if (rank := self.ranks.get(raw)) is not None:
                self.known[piece] = rank.to_bytes(4, "little")
            elif len(raw) > _WIDEST:
                self.known[piece] = self._merge_long(raw)
            else:
                by_width.setdefault((len(raw) + 3) // 4 if len(raw) <= 32 else 8 + len(raw).bit_length(), []).append(piece)
        for group in by_width.values():
            for i in range(0, len(group), 8192):
                part = group[i : i + 8192]
                self.known.update(zip(part, self._merge_rows([p.encode() for p in part]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of every text."""
        out = []
        for i in range(0, len(texts), 256):
            cut = [_split().findall(t) for t in texts[i : i + 256]]
            self.learn(set().union(*cut))
            out += [b"".join(map(self.known.__getitem__, pieces)) for pieces in cut]
        return out

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(1)
def _split():
    return regex.compile(SPLIT)


@lru_cache(2)
def _byte_pairs(rank_file: bytes) -> BytePairs:
    return BytePairs(rank_file)


def read_ranks(path: str) -> bytes:
    """The rank file's bytes, read where the job is planned and sent along with its tasks."""
    with open(path, "rb") as file:
        return file.read()


def token_ids(text: Column, rank_file: bytes) -> Column:
    """Token ids of whole texts: little-endian unsigned 32-bit integers, packed.

    No special tokens are added or recognised. A null or empty text has no tokens
    (an empty value, not null).
    """

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(_byte_pairs(rank_file).encode([t or "" for t in texts]), dtype="object")

    return encode(text)


def decoded(ids: Column, rank_file: bytes) -> Column:
    """The UTF-8 bytes that packed token ids stand for; null ids give no bytes."""

    @F.pandas_udf("binary")
    def decode(packed: pd.Series) -> pd.Series:
        coder = _byte_pairs(rank_file)
        return pd.Series([coder.decode(bytes(x or b"")) for x in packed], dtype="object")

    return decode(ids)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
