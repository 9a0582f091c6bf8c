"""Exact de-duplication with an index of live texts behind cuckoo filters.

Every text is known by its SHA-256 digest. The digests are dealt to shards,
and each shard keeps a cuckoo filter in front of its bucket of stored digests.
A digest the filter has not seen is new without looking at the bucket; a hit is
verified against the stored digests, since the filter may err on that side.
Unlike a Bloom filter, a cuckoo filter can forget: a withdrawn text is taken
out of the filter and out of the bucket. When the filter overflows it is
rebuilt at twice the size from the stored digests.

Copies are combined inside each map task before the shuffle, so a text that a
third of all documents share reaches its shard as one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.session import ship_with_tasks

ship_with_tasks(__name__)

SLOTS = 4
MAX_KICKS = 200


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


class CuckooFilter:
    """Set of 64-bit keys with insertion, deletion and a small rate of false hits, never a false miss.

    A key is a 16-bit mark in one of two buckets; each bucket follows from the
    other and the mark, so marks can move without their keys. All operations
    take whole arrays.
    """

    def __init__(self, capacity: int = 1024) -> None:
        buckets = 1 << max(4, int(np.ceil(np.log2(max(1, capacity) / SLOTS / 0.8))))
        self.table = np.zeros((buckets, SLOTS), np.uint16)

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        marks = (keys >> np.uint64(48)).astype(np.uint16)
        marks[marks == 0] = 1
        first = (_mixed(keys) & np.uint64(len(self.table) - 1)).astype(np.int64)
        return marks, first, self._other(first, marks)

    def _other(self, buckets: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return buckets ^ (_mixed(marks.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        marks, first, second = self._places(keys)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add distinct keys; False if the table is too full for them and must be rebuilt larger."""
        marks, at, _ = self._places(keys)
        for kick in range(MAX_KICKS):
            if not len(marks):
                return True
            # One mark per bucket and pass, so that no two are written to the same slot.
            _, now = np.unique(at, return_index=True)
            free = self.table[at[now]] == 0
            open_slot = free.any(axis=1)
            slot = np.where(open_slot, free.argmax(axis=1), kick % SLOTS)
            displaced = self.table[at[now], slot]
            self.table[at[now], slot] = marks[now]
            moved = ~open_slot
            later = np.ones(len(marks), bool)
            later[now] = False
            # Marks that found their bucket taken this pass try their other bucket next.
            marks, at = (
                np.concatenate([marks[later], displaced[moved]]),
                np.concatenate([self._other(at[later], marks[later]), self._other(at[now][moved], displaced[moved])]),
            )
        return False

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted before."""
        for mark, *places in zip(*self._places(keys), strict=True):
            for bucket in places:
                found = np.flatnonzero(self.table[bucket] == mark)
                if len(found):
                    self.table[bucket, found[0]] = 0
                    break


class LiveTexts:
    """One shard: the stored digests with the id that stands for each, behind a cuckoo filter."""

    def __init__(self) -> None:
        self.filter = CuckooFilter()
        self.stored: dict[bytes, list] = {}

    @staticmethod
    def _keys(digests: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(d[:8] for d in digests), np.uint64)

    def add(self, digests: list[bytes], ids: list, copies: list[int]) -> None:
        """Add distinct digests, each with its largest id and number of copies."""
        hits = self.filter.contains(self._keys(digests))
        new = []
        for digest, doc, n, hit in zip(digests, ids, copies, hits, strict=True):
            entry = self.stored.get(digest) if hit else None  # the filter has no false misses
            if entry is None:
                self.stored[digest] = [doc, n]
                new.append(digest)
            else:
                entry[0] = doc if entry[0] is None or (doc is not None and doc > entry[0]) else entry[0]
                entry[1] += n
        if new and not self.filter.insert(self._keys(new)):
            self._resize()

    def remove(self, digests: list[bytes]) -> None:
        """Forget texts; unknown ones are passed over."""
        known = [d for d, hit in zip(digests, self.filter.contains(self._keys(digests)), strict=True) if hit and d in self.stored]
        self.filter.delete(self._keys(known))
        for digest in known:
            del self.stored[digest]

    def _resize(self) -> None:
        size = self.filter.table.size
        while True:
            size *= 2
            self.filter = CuckooFilter(size)
            if self.filter.insert(self._keys(list(self.stored))):
                return


def _combined(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Copies of one text within a batch become one row."""
    for frame in frames:
        yield frame.groupby(["digest", "withdrawn"], as_index=False, sort=False).agg(
            keep_id=("keep_id", "max"), copies=("copies", "sum")
        )[["digest", "withdrawn", "keep_id", "copies"]]


def _indexed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The live texts of one shard; withdrawn ones come last in it."""
    live = LiveTexts()
    for frame in _combined(frames):
        frame["keep_id"] = frame["keep_id"].astype(object).where(frame["keep_id"].notna(), None)
        gone = frame["withdrawn"].to_numpy(bool)
        added = frame[~gone]
        if len(added):
            live.add([bytes(d) for d in added["digest"]], [None if i is None else int(i) for i in added["keep_id"]], added["copies"].tolist())
        if gone.any():
            live.remove([bytes(d) for d in frame["digest"][gone]])
    entries = list(live.stored.items())
    for i in range(0, len(entries), 50_000):
        part = entries[i : i + 50_000]
        yield pd.DataFrame(
            {
                "digest": [d for d, _ in part],
                "keep_id": pd.array([e[0] for _, e in part], "Int64"),
                "group_size": np.array([e[1] for _, e in part], np.int64),
            }
        )


def _digests(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("text_sha256"))


def live_texts(docs: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """(digest, keep_id, group_size) of every distinct text of ``docs`` that is not among the ``withdrawn`` texts."""
    rows = _digests(docs).select(
        F.unhex("text_sha256").alias("digest"), F.lit(False).alias("withdrawn"), F.col("doc_id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("copies")
    )
    schema = "digest binary, withdrawn boolean, keep_id long, copies long"
    rows = rows.mapInPandas(_combined, schema)
    if withdrawn is not None:
        gone = withdrawn.select(F.unhex(F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)).alias("digest")).distinct()
        rows = rows.unionByName(gone.select("digest", F.lit(True).alias("withdrawn"), F.lit(None).cast("long").alias("keep_id"), F.lit(0).cast("long").alias("copies")))
    shards = rows.repartition("digest")
    if withdrawn is not None:
        shards = shards.sortWithinPartitions("withdrawn")
    return shards.mapInPandas(_indexed, "digest binary, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame, withdrawn: DataFrame | None = None) -> DataFrame:
    """Say for every document which copy of its text stays: the one with the largest id.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are not read. Returns doc_id, keep_id,
    group_size, kept and text_sha256. A null text counts as empty. Rows that repeat an id and its text
    each count and are kept together. Of equal texts, one without an id stays only if none has one.
    Texts of ``withdrawn`` (column ``text``) are removed from the index: their documents have a null
    keep_id, group_size 0 and are not kept. An empty table gives an empty result.
    """
    groups = live_texts(docs, withdrawn)
    if withdrawn is None:
        groups = groups.where("group_size > 1")
    groups = groups.select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id", "group_size", F.lit(True).alias("_found"))
    alone = withdrawn is None
    return _digests(docs).join(groups, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("_found") | F.lit(not alone), F.col("keep_id")).otherwise(F.col("doc_id").cast("long")).alias("keep_id"),
        F.coalesce("group_size", F.lit(int(alone)).cast("long")).alias("group_size"),
        F.when(F.col("_found"), F.col("keep_id").eqNullSafe(F.col("doc_id"))).otherwise(F.lit(alone)).alias("kept"),
        "text_sha256",
    )
