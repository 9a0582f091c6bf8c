"""Byte-level BPE: texts to token ids and back, by the ranks of a given vocabulary.

A text is cut into pieces by the split pattern, and within a piece the pair of
neighbours with the lowest rank is merged first, the leftmost one on ties,
until no pair is in the vocabulary. A segment tree over the byte positions of
a piece keeps the leftmost lowest pair at its root. A merge changes at most
three pairs, each a walk from a leaf to the root, so a piece of n bytes takes
n log n steps even if it is a single run of a hundred thousand bytes.

Short pieces are merged many at once, one column of arrays each. Every task
remembers the pieces it has met, as most words of a text are repeats.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.session import ship_with_tasks

ship_with_tasks(__name__)

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SHORT = 64
NO_PAIR = np.int64(1) << 60
REMEMBERED = 300_000
PIECES_AT_ONCE = 50_000


def split_pattern(pattern: str = SPLIT) -> regex.Pattern:
    """Compiled with white space as Unicode defines it, which leaves out the control characters 1C to 1F."""
    return regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))


class Vocabulary:
    """Token bytes by id, and the id that each pair of ids merges into."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            (ranks[token[:cut]] << 32) | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self._by_pair: dict[int, int] | None = None

    @classmethod
    def from_file(cls, path: str) -> Vocabulary:
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, NO_PAIR if it does not merge. It is also the id of the merged token."""
        pair = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NO_PAIR)

    def by_pair(self) -> dict[int, int]:
        if self._by_pair is None:
            self._by_pair = dict(zip(self.pairs.tolist(), self.merged.tolist(), strict=True))
        return self._by_pair


def _encode_short(pieces: list[bytes], width: int, vocabulary: Vocabulary) -> list[bytes]:
    """Merge pieces of at most ``width`` bytes (a power of two), all at once; row p of an array is byte position p."""
    n = len(pieces)
    every = np.arange(n)
    raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width).T
    length = np.array([len(p) for p in pieces])
    ids = vocabulary.single[raw]
    after = np.repeat(np.arange(1, width + 1)[:, None], n, axis=1)
    before = after - 2
    # A node holds rank * width + position, so the smaller of two is the lower rank or the one further left.
    tree = np.full((2 * width, n), NO_PAIR)
    place = np.arange(width - 1)[:, None]
    ranks = np.where(place + 1 < length, vocabulary.ranks_of(ids[:-1], ids[1:]), NO_PAIR)
    tree[width : 2 * width - 1] = np.where(ranks < NO_PAIR, ranks * width + place, NO_PAIR)
    for node in range(width - 1, 0, -1):
        np.minimum(tree[2 * node], tree[2 * node + 1], out=tree[node])
    alive = np.arange(width)[:, None] < length
    busy = every[tree[1] < NO_PAIR]
    while len(busy):
        rank, at = np.divmod(tree[1, busy], width)
        gone = after[at, busy]
        following, previous = after[gone, busy], before[at, busy]
        ids[at, busy] = rank
        alive[gone, busy] = False
        after[at, busy] = following
        has_next, has_previous = following < length[busy], previous >= 0
        before[following[has_next], busy[has_next]] = at[has_next]
        tree[width + gone, busy] = NO_PAIR
        new = vocabulary.ranks_of(rank, ids[np.minimum(following, width - 1), busy])
        tree[width + at, busy] = np.where(has_next & (new < NO_PAIR), new * width + at, NO_PAIR)
        back, cols = previous[has_previous], busy[has_previous]
        new = vocabulary.ranks_of(ids[back, cols], rank[has_previous])
        tree[width + back, cols] = np.where(new < NO_PAIR, new * width + back, NO_PAIR)
        nodes, cols = np.concatenate([gone, at, back]) + width, np.concatenate([busy, busy, cols])
        while nodes[0] > 1:
            nodes = nodes >> 1
            tree[nodes, cols] = np.minimum(tree[2 * nodes, cols], tree[2 * nodes + 1, cols])
        busy = busy[tree[1, busy] < NO_PAIR]
    flat = ids.T[alive.T].astype("<u4").tobytes()
    ends = np.cumsum(alive.sum(axis=0)) * 4
    return [flat[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)]


def _encode_long(piece: bytes, vocabulary: Vocabulary) -> bytes:
    """Merge one piece of any length with the same tree."""
    merged, none = vocabulary.by_pair(), int(NO_PAIR)
    n = len(piece)
    width = 1 << (n - 1).bit_length()
    ids = vocabulary.single[np.frombuffer(piece, np.uint8)].tolist()
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))

    def leaf(i: int) -> int:
        j = after[i]
        rank = merged.get((ids[i] << 32) | ids[j]) if j < n else None
        return none if rank is None else rank * width + i

    tree = [none] * width + [leaf(i) for i in range(n)] + [none] * (width - n)
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while tree[1] < none:
        rank, at = divmod(tree[1], width)
        gone, previous = after[at], before[at]
        ids[at], ids[gone] = rank, -1
        after[at] = after[gone]
        if after[at] < n:
            before[after[at]] = at
        for i, value in ((gone, none), (at, leaf(at)), *(((previous, leaf(previous)),) if previous >= 0 else ())):
            node = width + i
            tree[node] = value
            while node > 1:
                node >>= 1
                tree[node] = min(tree[2 * node], tree[2 * node + 1])
    return np.array([i for i in ids if i >= 0], "<u4").tobytes()


class Encoder:
    """Encodes texts, remembering the pieces met so far."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT) -> None:
        self.vocabulary = vocabulary
        self.pieces_of = split_pattern(pattern).findall
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: Iterable[str]) -> None:
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            raw = piece.encode()
            width = max(2, 1 << (len(raw) - 1).bit_length())
            if width > SHORT:
                self.known[piece] = _encode_long(raw, self.vocabulary)
            else:
                by_width.setdefault(width, []).append((piece, raw))
        for width, found in by_width.items():
            for i in range(0, len(found), PIECES_AT_ONCE):
                part = found[i : i + PIECES_AT_ONCE]
                self.known.update(zip([p for p, _ in part], _encode_short([r for _, r in part], width, self.vocabulary), strict=True))

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        return self.encode_all([text])[0]

    def encode_all(self, texts: list[str]) -> list[bytes]:
        pieces = [self.pieces_of(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self._learn({p for found in pieces for p in found if p not in self.known})
        return [b"".join(map(self.known.__getitem__, found)) for found in pieces]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _chunks(texts: list[str], chars: int = 1 << 20) -> Iterator[list[str]]:
    """Whole texts in lists of about ``chars`` characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode_documents(docs: DataFrame, vocabulary: str, digests_only: bool = False) -> DataFrame:
    """Encode every text and decode the ids again: doc_id, n_tokens, ids, ids_sha256 and decoded_sha256.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are not read. ``vocabulary`` is the path
    of a rank file, read where the job is started and sent to the tasks; its size does not depend on
    the data. ``ids`` is left out if ``digests_only``. A null text counts as empty and has no tokens.
    Repeated rows give repeated results; an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.from_file(vocabulary))
    sha = lambda b: hashlib.sha256(b).hexdigest()

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(shared.value)
        for frame in frames:
            at = 0
            for texts in _chunks(frame["text"].tolist()):
                ids = encoder.encode_all(texts)
                yield pd.DataFrame(
                    {
                        "doc_id": frame["doc_id"].iloc[at : at + len(texts)].to_numpy(),
                        "n_tokens": [len(i) // 4 for i in ids],
                        **({} if digests_only else {"ids": [np.frombuffer(i, "<u4").astype(np.int32) for i in ids]}),
                        "ids_sha256": [sha(i) for i in ids],
                        "decoded_sha256": [sha(encoder.decode(i)) for i in ids],
                    }
                )
                at += len(texts)

    kept = "" if digests_only else "ids array<int>, "
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, f"doc_id long, n_tokens long, {kept}ids_sha256 string, decoded_sha256 string"
    )
