"""Remove passages that occurred before, found by recompression.

Recompression names the words of a text and then, round by round, names pairs
of neighbouring symbols as new, longer symbols. Names are hashes of what they
stand for, so all tasks give equal strings equal names without agreeing on
them. Which neighbours pair up depends only on the two of them: half of all
names may stand left in a pair, the others right. Words in a run of equal words
get a name of their own; a run keeps its length, since a window that cuts a
run cannot know how long it is. So wherever a passage occurs, the symbols in
its interior are the same, and only a few words at its ends depend on what
surrounds it.

Every window of words therefore holds a symbol that any equal window holds at
the same place: the one with the smallest name in its interior, its anchor.
Neighbouring windows mostly share theirs. The anchor's name with the words
around it is the key under which the windows meet in the shuffle; a key that
occurs once settles all its windows at a glance, and under a shared key the
hashes of the whole windows verify which ones are equal.

A window met before in the same chunk of documents is known to be a repeat on
the spot. Only keys that hold another window are shuffled, so a passage that
a third of all documents share reaches its key as one row per chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.session import ship_with_tasks

ship_with_tasks(__name__)

WINDOW = 20
PAIR_ROUNDS = 2
# Words at either side of a window whose symbols may depend on its surroundings, after PAIR_ROUNDS rounds.
LEFT, RIGHT = 4, 8
CHUNK_CHARS = 4 << 20
# Longer texts are searched in pieces that share a window less one word. Positions in a chunk must fit PLACE_BITS.
PIECE_WORDS = 1 << 20
PLACE_BITS = 24
HASH_BYTES = 5
_FIRST = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _name(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Name of a pair of names; a pair read the other way round has another."""
    x = left * _FIRST + (np.atleast_1d(np.asarray(right, np.uint64)) ^ np.uint64(0xD6E8FEB86659FD93)) * np.uint64(0xC2B2AE3D27D4EB4F)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _spans(names: np.ndarray, length: int) -> np.ndarray:
    """Name of the ``length`` words from each word on, put together from spans of doubling length."""
    whole, span, done = None, names, 0
    for bit in range(length.bit_length()):
        if length >> bit & 1:
            if whole is None:
                whole = span
            else:
                n = len(span) - done
                whole = _name(whole[:n], span[done:])
            done += 1 << bit
        if length >> bit + 1:
            span = _name(span[: -(1 << bit)], span[1 << bit :])
    return whole[: len(names) - length + 1]


def recompress(words: np.ndarray, text_of: np.ndarray, rounds: int = PAIR_ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """(names, starts) of the symbols after naming runs once and pairs ``rounds`` times.

    ``words`` are word names and ``text_of`` the text each belongs to; no symbol spans two texts.
    """
    same = (words[1:] == words[:-1]) & (text_of[1:] == text_of[:-1])
    in_run = np.concatenate([same, [False]]) | np.concatenate([[False], same])
    names, starts = np.where(in_run, _name(words, 1), words), np.arange(len(words))
    for turn in range(rounds):
        right = (_name(names, turn + 2) & np.uint64(1)).astype(bool)
        pairs = ~right[:-1] & right[1:] & (text_of[starts[:-1]] == text_of[starts[1:]])
        merged = np.flatnonzero(pairs)
        names = names.copy()
        names[merged] = _name(names[merged], names[merged + 1])
        keep = np.ones(len(names), bool)
        keep[merged + 1] = False
        names, starts = names[keep], starts[keep]
    return names, starts


def _anchors(words: np.ndarray, text_of: np.ndarray, window: int) -> np.ndarray:
    """Word at which the anchor of each window starts: the smallest symbol name in its interior, leftmost on ties."""
    names, starts = recompress(words, text_of)
    place = np.uint64((1 << PLACE_BITS) - 1)
    rank = np.full(len(words), _LAST)
    rank[starts] = (_name(names, 99) & ~place) | starts.astype(np.uint64)
    width, span, low = window - LEFT - RIGHT + 1, 1, rank[LEFT:]
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    n = len(words) - window + 1
    return (np.minimum(low[:n], low[width - span :][:n]) & place).astype(np.int64)


def _word_lists(texts: list) -> list[list[bytes]]:
    return [[] if t is None else t.encode().split() for t in texts]


def _bits(at: np.ndarray, first: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    """Per group, the set of offsets of ``at`` from its ``first``, as bits."""
    mask = np.zeros(n, np.int64)
    np.bitwise_or.at(mask, group, np.int64(1) << (at - first))
    return mask


def _pieces(words: list[bytes], window: int, piece_words: int) -> list[tuple[int, list[bytes]]]:
    """(first word, words) of pieces that hold each window of ``words`` once; ``piece_words`` windows at most in each."""
    return [(at, words[at : at + piece_words + window - 1]) for at in range(0, max(1, len(words) - window + 1), piece_words)]


def _windows(window: int, piece_words: int):
    schema_columns = ["key", "doc_id", "start", "hashes", "repeats"]

    def of_chunk(doc_ids: np.ndarray, offsets: np.ndarray, lists: list[list[bytes]]) -> pd.DataFrame | None:
        """A row per anchor: its key, place and window hashes; and which windows are known to be repeats already.

        ``lists`` holds words of the documents ``doc_ids``, from the word ``offsets`` on.
        """
        sizes = np.array([len(x) for x in lists])
        if sizes.max(initial=0) < window:
            return None
        text_of = np.repeat(np.arange(len(sizes)), sizes)
        begin = np.cumsum(sizes) - sizes
        words = pd.util.hash_array(np.array([w for x in lists for w in x], object))
        inside = np.flatnonzero(text_of[: len(words) - window + 1] == text_of[window - 1 :])
        hashes = _spans(words, window)[inside]
        anchor = _anchors(words, text_of, window)[inside]
        around = LEFT + RIGHT
        keys = _spans(words, around)[anchor - LEFT]
        docs, place = doc_ids[text_of[inside]], inside + (offsets - begin)[text_of[inside]]
        # The earliest of equal windows in this chunk stands for them; later ones are repeats.
        order = np.lexsort((place, docs, hashes))
        h, d, p = hashes[order], docs[order], place[order]
        head = np.concatenate([[True], h[1:] != h[:-1]])
        leader = np.flatnonzero(head)[np.cumsum(head) - 1]
        repeat = np.zeros(len(inside), bool)
        repeat[order] = (d != d[leader]) | (p != p[leader])
        # Consecutive windows with the same anchor make one row.
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (np.diff(inside) != 1)])
        group = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        known = _bits(inside[repeat], inside[first][group[repeat]], group[repeat], len(first))
        raw = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
        ends = np.append(first[1:], len(inside))
        rows = pd.DataFrame(
            {
                "key": keys[first].view(np.int64),
                "doc_id": docs[first],
                "start": place[first].astype(np.int32),
                "hashes": [raw[a * HASH_BYTES : b * HASH_BYTES] for a, b in zip(first.tolist(), ends.tolist(), strict=True)],
                "repeats": known,
            }
        )
        settled = known == (np.int64(1) << (ends - first)) - 1
        rows.loc[settled, "hashes"] = None
        # Settled rows need no partner and are spread evenly.
        rows.loc[settled, "key"] = np.arange(settled.sum()) * 7919 + int(rows["key"].iloc[0] >> 8)
        return rows

    def chunks(doc_ids: np.ndarray, lists: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, list[list[bytes]]]]:
        """The short texts together, and each piece of a long one by itself."""
        long = np.array([len(x) - window + 1 > piece_words for x in lists], bool)
        short = np.flatnonzero(~long)
        if len(short):
            yield doc_ids[short], np.zeros(len(short), np.int64), [lists[i] for i in short]
        for i in np.flatnonzero(long):
            for at, words in _pieces(lists[i], window, piece_words):
                yield doc_ids[i : i + 1], np.array([at]), [words]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            ids, texts = frame["doc_id"].to_numpy(), frame["text"].tolist()
            cuts = np.cumsum([len(t) for t in texts]) // CHUNK_CHARS
            for at in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(cuts)) + 1):
                for part in chunks(ids[at], _word_lists(texts[at[0] : at[-1] + 1]) if len(at) else []):
                    if (rows := of_chunk(*part)) is not None:
                        yield rows[schema_columns]

    return run


def _repeats(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows arrive in order of their key. Verify under each shared key which windows occurred before."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        keys = frame["key"].to_numpy()
        whole = int(np.searchsorted(keys, keys[-1]))
        rest = frame.iloc[whole:]
        yield _verified(frame.iloc[:whole])
    if rest is not None:
        yield _verified(rest)


def _verified(rows: pd.DataFrame) -> pd.DataFrame:
    keys = rows["key"].to_numpy()
    shared = np.zeros(len(keys), bool)
    same = keys[1:] == keys[:-1]
    shared[1:] |= same
    shared[:-1] |= same
    repeats = rows["repeats"].to_numpy().copy()
    meet = np.flatnonzero(shared & rows["hashes"].notna().to_numpy())
    if len(meet):
        packed = [bytes(b) for b in rows["hashes"].iloc[meet]]
        count = np.array([len(b) // HASH_BYTES for b in packed])
        padded = np.zeros((count.sum(), 8), np.uint8)
        padded[:, :HASH_BYTES] = np.frombuffer(b"".join(packed), np.uint8).reshape(-1, HASH_BYTES)
        hashes = padded.view("<u8")[:, 0]
        row = np.repeat(meet, count)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        docs, place, key = rows["doc_id"].to_numpy()[row], rows["start"].to_numpy()[row] + offset, keys[row]
        order = np.lexsort((place, docs, hashes, key))
        k, h, d, p = key[order], hashes[order], docs[order], place[order]
        head = np.concatenate([[True], (k[1:] != k[:-1]) | (h[1:] != h[:-1])])
        leader = np.flatnonzero(head)[np.cumsum(head) - 1]
        late = order[(d != d[leader]) | (p != p[leader])]
        np.bitwise_or.at(repeats, row[late], np.int64(1) << offset[late])
    found = repeats != 0
    return pd.DataFrame({"doc_id": rows["doc_id"].to_numpy()[found], "start": rows["start"].to_numpy()[found], "windows": repeats[found]})


def _kept(window: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for doc, text, found in zip(frame["doc_id"], frame["text"], frame["found"], strict=True):
                words = [] if text is None else text.encode().split()
                n = len(words)
                if found is not None and len(found):
                    cover = np.zeros(n + 1, np.int64)
                    for part in found:
                        bits, at = part["windows"], part["start"]
                        while bits:
                            low = bits & -bits
                            begin = at + low.bit_length() - 1
                            cover[begin] += 1
                            cover[begin + window] -= 1
                            bits ^= low
                    words = [w for w, c in zip(words, np.cumsum(cover[:n]).tolist(), strict=True) if not c]
                kept = b" ".join(words)
                out.append((doc, n, n - len(words), kept.decode(), hashlib.sha256(kept).hexdigest()))
            yield pd.DataFrame(out, columns=["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    return run


def without_repeats(docs: DataFrame, window: int = WINDOW, piece_words: int = PIECE_WORDS) -> DataFrame:
    """Every document without the passages of ``window`` words or more that occurred before.

    Takes ``doc_id`` and ``text`` of ``docs``; ids are unique, and other columns are not read. A word
    goes if it lies in a window of words that also starts earlier: in a document with a smaller id, or
    further up in the same one. Windows are judged on the input, not on what is left. Texts with more than ``piece_words`` windows are searched
    piece by piece, with the same result. Returns doc_id,
    n_words, n_removed, kept_text (the words left, joined by single spaces) and kept_sha256. A null or
    empty text has no words. A document without an id is neither searched nor cut. Rows that
    repeat an id and its text are judged as one document. An empty table gives an empty result.
    """
    if window < LEFT + RIGHT + 3:
        raise ValueError(f"the window must have at least {LEFT + RIGHT + 3} words")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    keyed = rows.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInPandas(
        _windows(window, piece_words), "key long, doc_id long, start int, hashes binary, repeats long"
    )
    found = (
        keyed.repartition("key")
        .sortWithinPartitions("key")
        .mapInPandas(_repeats, "doc_id long, start int, windows long")
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_list(F.struct("start", "windows")).alias("found"))
    )
    return rows.join(found, F.col("doc_id") == F.col("_doc"), "left").select("doc_id", "text", "found").mapInPandas(
        _kept(window), "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string"
    )
