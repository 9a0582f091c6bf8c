"""Near-duplicate texts by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; texts that share most word shingles differ in few
of them. Fingerprints within ``max_bits`` of each other are linked, and linked
texts form groups.

Two fingerprints that differ in at most r bits agree in at least two of r + 2
blocks of bits. So each distinct fingerprint is dealt to one shard per pair of
blocks, keyed by its bits there, and every link lies whole in some shard. A
shard is searched with a BK-tree: a node's children hang on edges named by
their distance to it, and only edges within the radius of the query's own
distance can lead to a match. The trees stay where their shards are, as they
grow with the data; what a shard reports is one link per fingerprint, not
the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.plans.components import connected_components
from pitstop.session import ship_with_tasks

ship_with_tasks(__name__)

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
_CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a text: each bit is the majority over the hashes of its word shingles.

    Only A-Z are lower-cased. A text shorter than a shingle is one shingle; one without words gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    ends = (ends - 1).tolist()[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), _CHUNK):
        hashes = [digest(joined[s:e], SEED) for s, e in zip(starts[at : at + _CHUNK], ends[at : at + _CHUNK])]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends), bitorder="little").tobytes(), "little")


class BKTree:
    """Integers under Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, value: int) -> None:
        self.values.append(value)
        self.children.append({})
        node, new = 0, len(self.values) - 1
        while node != new:
            node = self.children[node].setdefault((self.values[node] ^ value).bit_count(), new)

    def within(self, value: int, radius: int) -> list[int]:
        """Positions, in order of adding, of the values at most ``radius`` away."""
        found, open_nodes = [], [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (self.values[node] ^ value).bit_count()
            if distance <= radius:
                found.append(node)
            open_nodes += [child for edge, child in self.children[node].items() if abs(edge - distance) <= radius]
        return found


def _shard_links(prints: list[int], nodes: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints of a shard which are within reach: one fewer than each group has members."""
    tree, root = BKTree(), list(range(len(prints)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, value in enumerate(prints):
        for near in tree.within(value, radius):
            a, b = top(i), top(near)
            if a != b:
                root[max(a, b)] = min(a, b)
                yield nodes[a], nodes[b]
        tree.add(value)


def _links(radius: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Shards arrive in order; the last one of a batch may go on in the next."""
        rest = None
        for frame in frames:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            same = (frame["pair"].to_numpy()[1:] == frame["pair"].to_numpy()[:-1]) & (frame["bits"].to_numpy()[1:] == frame["bits"].to_numpy()[:-1])
            edges = np.concatenate([[0], np.flatnonzero(~same) + 1])
            yield found(frame, edges)
            rest = frame.iloc[edges[-1] :]
        if rest is not None:
            yield found(rest, np.array([0, len(rest)]))

    def found(frame: pd.DataFrame, edges: np.ndarray) -> pd.DataFrame:
        prints, nodes = frame["print"].to_numpy().view(np.uint64), frame["node"].to_numpy()
        links = []
        for k in np.flatnonzero(np.diff(edges) > 1):
            part = slice(edges[k], edges[k + 1])
            links += _shard_links(prints[part].tolist(), nodes[part].tolist(), radius)
        return pd.DataFrame(links, columns=["u", "v"], dtype=np.int64)

    return run


def _block_pairs(max_bits: int) -> list[int]:
    """Masks of all pairs of ``max_bits`` + 2 blocks of bits, as signed longs."""
    cuts = np.linspace(0, 64, max_bits + 3).round().astype(int).tolist()
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print): the SimHash of every text, as a signed long."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            prints = np.array([simhash(t, shingle_words) for t in frame["text"]], np.uint64).view(np.int64)
            yield pd.DataFrame({"doc_id": frame["doc_id"], "print": prints})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, print long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group of every document: doc_id, fingerprint (16 hex digits) and component_id.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are not read. ``component_id`` is the
    smallest id that can be reached over links of at most ``max_bits`` differing bits, the document's
    own included. Null, empty and blank texts have fingerprint zero and are linked like any other.
    Equal texts and repeated rows share a fingerprint and so a group. A document without an id
    gets the group of its fingerprint, null if nobody else has it. An empty table gives an empty result.
    """
    prints = fingerprints(docs, shingle_words).checkpoint(eager=True)
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("node"))
    shards = distinct.where("node IS NOT NULL").select(
        "print", "node", F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in _block_pairs(max_bits)])).alias("pair", "bits")
    )
    links = (
        shards.repartition("pair", "bits")
        .sortWithinPartitions("pair", "bits", "print")
        .mapInPandas(_links(max_bits), "u long, v long")
    )
    labelled = distinct.join(connected_components(links), "node", "left").select(
        F.col("print").alias("_print"), F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(labelled, F.col("print") == F.col("_print")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
