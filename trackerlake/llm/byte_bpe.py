"""Byte-level BPE over whole texts, merged in bulk as numpy matrices.

A text is cut by a split pattern, and each piece becomes a line of byte tokens.
Pieces of similar length share a padded matrix. In every round each piece merges
its leftmost pair of lowest rank, which is looked up in a hash table of token
pairs, until no piece has a pair left. Pieces that occur again within a task are
taken from a bounded memo.

Token ids are packed as little-endian unsigned 32-bit integers, the usual
format of token shards. A null or empty text has no ids and decodes to an
empty value; every other text decodes to exactly its UTF-8 bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from trackerlake.llm.storage import share

# The split pattern that the rank files were made for.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space next to other white space.
SPACE_IN_RUN = regex.compile(r" \s|\s ")

NO_MERGE = np.iinfo(np.int32).max
NO_PAIR = np.iinfo(np.int64).max
PAD = -1
MEMO_PARTS = 150_000
CHUNK_CHARS = 250_000
MATRIX_CELLS = 100_000
LONG_ROW = 512


class PairTable:
    """Open-addressing hash table from a pair of token ids to the id of their merge."""

    EMPTY = np.uint64(2**64 - 1)

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        bits = max(4, int(len(merged) * 4).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, self.EMPTY)
        self.merged = np.full(1 << bits, NO_MERGE, dtype=np.int32)
        keys = self._key(left, right)
        slots, waiting = self._slot(keys), np.arange(len(keys))
        while waiting.size:
            free = waiting[self.keys[slots[waiting]] == self.EMPTY]
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots[waiting]] == keys[waiting]
            self.merged[slots[waiting[placed]]] = merged[waiting[placed]]
            waiting = waiting[~placed]
            slots[waiting] = (slots[waiting] + 1) & self.mask

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint32).astype(np.uint64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged id of each pair, NO_MERGE where the pair does not merge."""
        keys = self._key(left, right)
        slots, out = self._slot(keys), np.full(len(keys), NO_MERGE, dtype=np.int32)
        open_ = np.arange(len(keys))
        while open_.size:
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.merged[slots[open_[hit]]]
            open_ = open_[~hit & (found != self.EMPTY)]
            slots[open_] = (slots[open_] + 1) & self.mask
        return out


class Vocabulary:
    """Byte strings by token id, with the merges that the ranks imply."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        left, right, merged = np.array(pairs, dtype=np.int32).reshape(-1, 3).T
        self.merge = PairTable(left, right, merged)
        self.byte_pairs = self.merge(np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256))

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a rank file: one base64 token and its rank per line."""
        with open(path, "rb") as lines:
            rows = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in rows})

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """The packed token ids of each piece; a piece that is a token itself keeps its id."""
        out = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                out[i] = self.ranks[piece].to_bytes(4, "little")
            elif piece:
                buckets.setdefault(len(piece).bit_length(), []).append(i)
        for bucket in buckets.values():
            width = max(len(pieces[i]) for i in bucket)
            step = 1 if width > LONG_ROW else max(1, MATRIX_CELLS // width)
            for start in range(0, len(bucket), step):
                rows = bucket[start : start + step]
                merged = self._merge_long if width > LONG_ROW else self._merge_rows
                for i, ids in zip(rows, merged([pieces[i] for i in rows]), strict=True):
                    out[i] = ids
        return out

    def _merge_rows(self, pieces: list[bytes]) -> list[bytes]:
        """Merge all pieces of one padded matrix, a pair a piece and round.

        Each piece is a column. Its tokens stay where they start, linked to the tokens
        before and after them. The last row is padding, which every piece ends with.
        """
        n, sizes = len(pieces), np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        width = int(sizes.max()) + 1
        place, each = np.arange(width)[:, None], np.arange(n)
        letters = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        letters = letters[np.minimum(np.cumsum(sizes) - sizes + place, len(letters) - 1)]
        ids = np.where(place < sizes, self.byte_ids[letters], PAD)
        # The lowest of these is the leftmost pair of lowest rank.
        order = np.full((width, n), NO_PAIR)
        ranks = self.byte_pairs[letters[:-1].astype(np.int32) << 8 | letters[1:]]
        np.copyto(order[:-1], ranks.astype(np.int64) * width + place[:-1], where=(ranks != NO_MERGE) & (place[1:] < sizes))
        after = np.repeat(np.minimum(place + 1, width - 1), n, axis=1).ravel()
        before = np.repeat(place - 1, n, axis=1).ravel()
        flat_ids, flat_order = ids.ravel(), order.ravel()
        while True:
            best = order.min(axis=0)
            columns = np.flatnonzero(best != NO_PAIR)
            if not columns.size:
                break
            merged, at = np.divmod(best[columns], width)
            here = at * n + columns
            gone = after[here] * n + columns
            right = after[gone]
            next_ = right * n + columns
            flat_ids[here], flat_ids[gone] = merged, PAD
            flat_order[gone] = NO_PAIR
            after[here], before[next_] = right, at
            flat_order[here] = self._order(merged, flat_ids[next_], at, width)
            left = before[here]
            inner = np.flatnonzero(left >= 0)
            left, previous = left[inner], left[inner] * n + columns[inner]
            flat_order[previous] = self._order(flat_ids[previous], merged[inner], left, width)
        stay = ids.T != PAD
        ends = np.cumsum(stay.sum(axis=1)) * 4
        packed = ids.T[stay].astype("<u4").tobytes()
        return [packed[a:b] for a, b in pairwise([0, *ends.tolist()])]

    def _order(self, left: np.ndarray, right: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
        ranks = self._pair_ranks(left, right)
        return np.where(ranks == NO_MERGE, NO_PAIR, ranks.astype(np.int64) * width + at)

    def _merge_long(self, pieces: list[bytes]) -> list[bytes]:
        """The same for one very long piece, closing each gap in place."""
        ids = np.append(self.byte_ids[np.frombuffer(pieces[0], dtype=np.uint8)], np.int32(PAD))
        ranks = self._pair_ranks(ids[:-1], ids[1:])
        size = len(ranks)
        while (best := ranks[(at := int(ranks[:size].argmin()))]) != NO_MERGE:
            ids[at] = best
            ids[at + 1 : size] = ids[at + 2 : size + 1]
            ranks[at : size - 1] = ranks[at + 1 : size]
            size -= 1
            near = np.arange(max(0, at - 1), min(size, at + 1))
            ranks[near] = self._pair_ranks(ids[near], ids[near + 1])
        return [ids[:size].astype("<u4").tobytes()]

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self.merge(left.ravel(), right.ravel())
        ranks[(left.ravel() == PAD) | (right.ravel() == PAD)] = NO_MERGE
        return ranks.reshape(left.shape)


def encode(spark: SparkSession, vocabulary: Vocabulary, text: Column) -> Column:
    """The token ids of ``text``, packed as little-endian unsigned 32-bit integers."""
    shared = share(spark, vocabulary)

    @F.arrow_udf("binary")
    def packed_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, split, memo = shared(), regex.compile(SPLIT_PATTERN), {}
        for texts in batches:
            out: list[bytes] = []
            for chunk in _chunks(texts):
                parts = [_parts(text, split) for text in chunk]
                new = list(set().union(*parts).difference(memo))
                pieces = [split.findall(part) for part in new]
                distinct = list(set().union(*pieces))
                ids = dict(zip(distinct, vocabulary.encode_pieces([p.encode() for p in distinct]), strict=True))
                memo.update((part, b"".join(map(ids.__getitem__, p))) for part, p in zip(new, pieces, strict=True))
                out.extend(b"".join(map(memo.__getitem__, p)) for p in parts)
                if len(memo) > MEMO_PARTS:
                    memo.clear()
            yield pa.array(out, pa.binary())

    return packed_ids(F.coalesce(text, F.lit("")))


def decode(spark: SparkSession, vocabulary: Vocabulary, ids: Column) -> Column:
    """The bytes that packed token ids stand for."""
    shared = share(spark, vocabulary.tokens)

    @F.arrow_udf("binary")
    def text_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token = shared().__getitem__
        for packed in batches:
            texts = (b"".join(map(token, np.frombuffer(ids.as_buffer(), dtype="<u4").tolist())) for ids in packed)
            yield pa.array(texts, pa.binary())

    return text_bytes(F.coalesce(ids, F.lit(b"")))


def _parts(text: str, split: regex.Pattern) -> list[str]:
    """Cut a text where no piece can span the cut: before each single space.

    A piece holds a space only at its start or within a run of white space, so a
    text whose spaces all stand alone splits alike as a whole and word by word.
    """
    if "  " in text or SPACE_IN_RUN.search(text):
        return split.findall(text)
    first, *rest = text.split(" ")
    return [first, *map(" ".__add__, rest)]


def _chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Runs of texts of about CHUNK_CHARS characters, so that few pieces are held at once."""
    chunk: list[str] = []
    size = 0
    for text in texts:
        chunk.append(text.as_py())
        size += len(chunk[-1])
        if size >= CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
