"""Hard negatives for contrastive training, read from blocks with zone maps.

For an anchor and one of its positives, a hard negative is a row of another
label whose score with the anchor lies in a window below the positive's: close
enough to teach something, too far to be a mislabelled positive.

Candidates are sorted by label and then along a Hilbert curve through the space
of vectors, and written as blocks, one Parquet row each, so that a block holds
neighbours. Its zone map is the smallest and largest value of every dimension,
in columns of their own. By interval arithmetic they bound the score that any
vector of the block can have with an anchor. An anchor is sent only to blocks
whose bounds meet one of its windows.

Anchors and zone maps meet in pieces of bounded size, and so do anchors and
blocks. What an anchor finds in a block is a handful of rows, so the
final ranking shuffles little, and a frequent label is just many blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitstop.session import fresh_folder, ship_with_tasks

ship_with_tasks(__name__)

POSITIVES = 5
NEGATIVES = 3
LOW_PERCENT = 50
HIGH_PERCENT = 95
BLOCK_ROWS = 8192
SLICE_ROWS = 32768  # anchors that meet a block, or a piece of the zone maps, in one group
CURVE_BITS = 2
_CHUNK = 256


def hilbert_keys(cells: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Position along the Hilbert curve of every row of ``cells`` (whole numbers below 2**bits), as sortable bytes.

    Going down from the highest bit, each cube of the grid is turned so that the curve enters it
    where it left the one before; the Gray code of what remains is the order of the cubes.
    """
    x = cells.astype(np.int64).copy()
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(x.shape[1]):
            upper = (x[:, axis] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[:, 0] ^ x[:, axis]) & below)
            x[:, 0] ^= np.where(upper, below, swap)
            x[:, axis] ^= swap
    x = np.bitwise_xor.accumulate(x, axis=1)
    turn = np.zeros(len(x), np.int64)
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[:, -1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= turn[:, None]
    planes = [(x >> level) & 1 for level in range(bits - 1, -1, -1)]
    packed = np.packbits(np.concatenate(planes, axis=1).astype(np.uint8), axis=1)
    return [row.tobytes() for row in packed]


def _matrix(packed: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(packed), kind).reshape(len(packed), -1).astype(np.float64)


def _placed(dims: int, spread: float, kind: str):
    """Vectors as bytes, with their position along the curve; shorter ones are filled up with zeros."""

    def run(frames):
        for frame in frames:
            values = np.zeros((len(frame), dims))
            for i, vector in enumerate(frame["vector"]):
                values[i, : len(vector)] = vector
            cells = np.clip(np.floor(values / spread) + (1 << CURVE_BITS - 1), 0, (1 << CURVE_BITS) - 1)
            yield pd.DataFrame({
                "vec_id": frame["vec_id"], "label": frame["label"],
                "curve": hilbert_keys(cells), "vector": [v.tobytes() for v in values.astype(kind)],
            })

    return run


def _packed(kind: str):
    """Runs of up to ``BLOCK_ROWS`` sorted rows as one row each, named by their first id, with the zone map."""

    def block(rows: pd.DataFrame) -> dict:
        values, labels = _matrix(rows["vector"], kind), rows["label"].to_numpy(np.int64)
        return {
            "block": int(rows["vec_id"].iloc[0]), "first_label": int(labels.min()), "last_label": int(labels.max()),
            "low": values.min(axis=0).tobytes(), "high": values.max(axis=0).tobytes(),
            "ids": rows["vec_id"].to_numpy(np.int64).tobytes(), "labels": labels.tobytes(), "vectors": b"".join(rows["vector"]),
        }

    def run(frames):
        rest = None
        for frame in frames:
            rest = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            while len(rest) >= BLOCK_ROWS:
                yield pd.DataFrame([block(rest.iloc[:BLOCK_ROWS])])
                rest = rest.iloc[BLOCK_ROWS:]
        if rest is not None and len(rest):
            yield pd.DataFrame([block(rest)])

    return run


def _windows(anchors: pd.DataFrame, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest whole score of each anchor's windows; NaN where it has fewer positives."""
    scores = np.stack(anchors["positive_scores"])
    return np.ceil(low * scores / 100), np.floor(high * scores / 100)


def _top(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k highest allowed scores of every row; of equal ones the first columns."""
    masked = np.where(allowed, scores, -np.inf)
    k = min(k, masked.shape[1])
    least = np.partition(masked, -k, axis=1)[:, -k]
    rows, columns = np.nonzero(allowed & (masked >= least[:, None]))
    order = np.lexsort((columns, -masked[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[place < k], columns[place < k]


def _found_in_block(kind: str, find: Callable):
    """Run ``find`` on the anchors sent to a block, some at a time, with the block's rows in id order."""

    def run(anchors: pd.DataFrame, blocks: pd.DataFrame) -> pd.DataFrame:
        found = []
        for block in blocks.itertuples():
            ids, labels = np.frombuffer(block.ids, np.int64), np.frombuffer(block.labels, np.int64)
            order = np.argsort(ids)
            vectors = np.frombuffer(block.vectors, kind).reshape(len(ids), -1)[order].astype(np.float64)
            for at in range(0, len(anchors), _CHUNK):
                part = anchors.iloc[at : at + _CHUNK].reset_index(drop=True)
                scores = _matrix(part["vector"], kind) @ vectors.T
                same = part["label"].to_numpy()[:, None] == labels[order][None, :]
                found += find(part, scores, same, ids[order])
        return pd.concat(found, ignore_index=True) if found else pd.DataFrame()

    return run


def _find_positives(k: int):
    def find(anchors, scores, same, ids):
        rows, columns = _top(scores, same & (anchors["vec_id"].to_numpy()[:, None] != ids[None, :]), k)
        yield pd.DataFrame({"anchor_id": anchors["vec_id"].to_numpy()[rows], "positive_id": ids[columns], "positive_score": scores[rows, columns].astype(np.int64)})

    return find


def _find_negatives(k: int, low: int, high: int):
    def find(anchors, scores, same, ids):
        least, most = _windows(anchors, low, high)
        positive_ids, positive_scores = np.stack(anchors["positive_ids"]), np.stack(anchors["positive_scores"])
        for i in range(least.shape[1]):
            # Comparing with NaN is false, so an anchor without this positive finds nothing.
            rows, columns = _top(scores, ~same & (scores >= least[:, i : i + 1]) & (scores <= most[:, i : i + 1]), k)
            yield pd.DataFrame({
                "anchor_id": anchors["vec_id"].to_numpy()[rows], "positive_id": positive_ids[rows, i].astype(np.int64), "negative_id": ids[columns],
                "positive_score": positive_scores[rows, i].astype(np.int64), "negative_score": scores[rows, columns].astype(np.int64),
            })

    return find


def _holds_label(kind: str):
    def needed(anchors: pd.DataFrame, zones: pd.DataFrame) -> np.ndarray:
        labels = anchors["label"].to_numpy()[:, None]
        return (zones["first_label"].to_numpy()[None, :] <= labels) & (labels <= zones["last_label"].to_numpy()[None, :])

    return needed


def _meets_window(kind: str, low: int, high: int):
    def needed(anchors: pd.DataFrame, zones: pd.DataFrame) -> np.ndarray:
        vectors, floor, ceiling = _matrix(anchors["vector"], kind), _matrix(zones["low"], "<f8"), _matrix(zones["high"], "<f8")
        up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
        most, least = up @ ceiling.T + down @ floor.T, up @ floor.T + down @ ceiling.T
        labels = anchors["label"].to_numpy()[:, None]
        others = (zones["first_label"].to_numpy()[None, :] != labels) | (zones["last_label"].to_numpy()[None, :] != labels)
        from_, to = _windows(anchors, low, high)
        meets = np.zeros(most.shape, bool)
        for i in range(from_.shape[1]):
            meets |= (least <= to[:, i : i + 1]) & (most >= from_[:, i : i + 1]) & (from_[:, i : i + 1] <= to[:, i : i + 1])
        return meets & others

    return needed


def _sent_to_blocks(needed: Callable):
    def run(anchors: pd.DataFrame, zones: pd.DataFrame) -> pd.DataFrame:
        sent = []
        for at in range(0, len(anchors), _CHUNK):
            part = anchors.iloc[at : at + _CHUNK]
            rows, columns = np.nonzero(needed(part, zones))
            sent.append(part.iloc[rows].assign(block=zones["block"].to_numpy()[columns]))
        return pd.concat(sent, ignore_index=True).drop(columns="shelf") if sent else pd.DataFrame()

    return run


def _spread_over(pieces: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(pieces - 1)))


def _search(anchors: DataFrame, blocks: DataFrame, needed: Callable, find: Callable, schema: str, sizes: tuple[int, int], kind: str) -> DataFrame:
    """What ``find`` gives for every anchor in the blocks that ``needed`` names for it."""
    slices, shelves = (math.ceil(n / SLICE_ROWS) or 1 for n in sizes)
    zones = blocks.select("block", "first_label", "last_label", "low", "high", F.pmod(F.xxhash64("block"), F.lit(shelves)).cast("int").alias("shelf"))
    sliced = anchors.withColumn("slice", F.pmod(F.xxhash64("vec_id"), F.lit(slices)).cast("int"))
    columns = ", ".join(f"{name} {kind_}" for name, kind_ in sliced.dtypes)
    sent = (
        sliced.withColumn("shelf", _spread_over(shelves)).groupBy("slice", "shelf")
        .cogroup(zones.withColumn("slice", _spread_over(slices)).groupBy("slice", "shelf"))
        .applyInPandas(_sent_to_blocks(needed), f"{columns}, block long")
    )
    # A block goes once to each slice of anchors.
    read = blocks.select("block", "ids", "labels", "vectors").withColumn("slice", _spread_over(slices))
    return sent.groupBy("block", "slice").cogroup(read.groupBy("block", "slice")).applyInPandas(_found_in_block(kind, find), schema)


def _ranked(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), F.asc(other))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
    low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT,
) -> DataFrame:
    """Hard negatives per anchor and positive: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Takes ``vec_id``, ``label`` and ``embedding`` of ``vectors``, whole numbers as doubles; scores are inner
    products, exact below 2**53. An anchor's positives are the ``positives`` best other rows of its label. Its
    hard negatives for one of them are the ``negatives`` best rows of other labels whose score lies between
    ``low_percent`` and ``high_percent`` of the positive's. Equal scores go by smaller id. Where fewer rows
    qualify, all are returned. Rows with a null id, label or vector, or a component that is null or not finite,
    take no part; shorter vectors count as filled up with zeros; of rows that repeat an id one stays. An empty
    table, and a positive whose window holds nothing, give no rows.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull())
        .where(finite)
        .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"), F.col("embedding").cast("array<double>").alias("vector"))
        .groupBy("vec_id").agg(F.min(F.struct("label", "anchor", "vector")).alias("r")).select("vec_id", "r.*")
        .checkpoint(eager=True)
    )
    size = F.aggregate("vector", F.lit(0.0), lambda a, x: a + F.abs(x))
    total = rows.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("dims"),
        F.max(F.array_max(F.transform("vector", F.abs))).alias("peak"), F.avg(size / F.greatest(F.size("vector"), F.lit(1))).alias("spread"),
    ).first()
    kind = "<i2" if (total["peak"] or 0) < 1 << 15 else "<f8"
    place = _placed(total["dims"] or 1, total["spread"] or 1.0, kind)
    placed = lambda part: part.mapInPandas(place, "vec_id long, label long, curve binary, vector binary")
    order = ["label", "curve", "vec_id"]
    folder = fresh_folder(spark, "candidate-blocks")
    (
        placed(rows).repartitionByRange(math.ceil(total["rows"] / (4 * BLOCK_ROWS)) or 1, *order).sortWithinPartitions(*order)
        .mapInPandas(_packed(kind), "block long, first_label long, last_label long, low binary, high binary, ids binary, labels binary, vectors binary")
        .write.parquet(folder)
    )
    blocks = spark.read.parquet(folder)
    sizes = total["anchors"], math.ceil(total["rows"] / BLOCK_ROWS)

    anchors = placed(rows.where("anchor")).select("vec_id", "label", "vector")
    found = _search(anchors, blocks, _holds_label(kind), _find_positives(positives), "anchor_id long, positive_id long, positive_score long", sizes, kind)
    best = _ranked(found, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("p"))
    filled = lambda field: F.slice(F.concat(F.col(f"p.{field}").cast("array<double>"), F.array_repeat(F.lit(float("nan")), positives)), 1, positives)
    armed = anchors.join(best, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", filled("positive_score").alias("positive_scores"), F.col("p.positive_id").alias("ids"))
    armed = armed.select("vec_id", "label", "vector", "positive_scores", F.slice(F.concat("ids", F.array_repeat(F.lit(0).cast("long"), positives)), 1, positives).alias("positive_ids"))
    schema = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    met = _search(armed, blocks, _meets_window(kind, low_percent, high_percent), _find_negatives(negatives, low_percent, high_percent), schema, sizes, kind)
    return _ranked(met, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
