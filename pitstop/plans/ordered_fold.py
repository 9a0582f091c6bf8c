"""Exact per-key sequential folds that scale past hot keys.

Some shop rules are genuinely sequential per key: the login limiter opens a
window at a client's first attempt and the next one only after it expires; the
overdraft guard accepts a redemption only if the balance *left by the accepted
requests before it* covers it. A plain ``groupBy(key).applyInPandas`` would put
a key's whole history in one task's memory, and one client or fleet account
can hold a large share of all rows.

Instead the rows are range-partitioned on ``(key, order...)``: Spark samples
the sort key and cuts it into balanced ranges, so a hot key spreads over many
consecutive partitions. The sorted layout is checkpointed to the shared
checkpoint folder, which both fixes the partition contents for the passes
below and survives a lost executor. Every pass reads its partition in Arrow
batches and carries the state from one to the next, so a task needs the same
memory however large its partition is.

* Pass 1 (parallel): each partition reports the state of its last key, begun
  afresh, which is exact if that key begins there. If one key fills the whole
  partition, it also reports a transfer function: entry state -> exit state.
* Stitch (on the Spark driver): one small report per partition is chained in
  partition order. A transfer function may cover only part of the entry states.
  Partitions entered outside of it are run again from that state, all at once:
  the first of them surely has the right one, the others a guess that is kept
  if it proves right. States of different past soon meet, so this takes few rounds.
* Last pass (parallel): each partition labels its rows, starting its first key
  from the stitched entry state.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import Any, Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitstop.plans.ordering import shuffle_partitions
from pitstop.session import checkpoint_root, ship_with_tasks

ship_with_tasks(__name__)

BATCH_ROWS = 10_000


class OutOfReach(Exception):
    """A transfer function does not cover this entry state."""


@dataclass(frozen=True)
class FoldSpec:
    key: str
    order: tuple[str, ...]
    # rows of one key (sorted) -> small, picklable transfer function
    summarize: Callable[[pd.DataFrame], Any]
    # transfer functions of consecutive rows -> that of both together
    compose: Callable[[Any, Any], Any]
    # (transfer function, entry state or None) -> exit state; may raise OutOfReach
    advance: Callable[[Any, Any], Any]
    # (sorted rows of any keys, entry state of the first key or None) -> labelled rows
    label: Callable[[pd.DataFrame, Any], pd.DataFrame]
    # labelled row -> state after it
    state_after: Callable[[pd.Series], Any]
    output_schema: str
    # column whose repeated values mark identical copies (adjacent after the sort); dropped in all passes
    dedupe_on: str | None = None


PARTITION = "_partition"


def _distinct(batches: Iterator[pd.DataFrame], dedupe_on: str | None) -> Iterator[pd.DataFrame]:
    """Non-empty batches without repeated copies, which may straddle two batches."""
    last = None
    for pdf in batches:
        if dedupe_on is not None and len(pdf):
            # Identical copies share the whole sort key, so they are adjacent and in one partition.
            values = pdf[dedupe_on].to_numpy()
            keep = np.append(last is None or values[0] != last, values[1:] != values[:-1])
            last = values[-1]
            pdf = pdf[keep].reset_index(drop=True)
        if len(pdf):
            yield pdf


def _last_run(keys: np.ndarray) -> int:
    """Where the last key of a sorted column begins."""
    changes = np.flatnonzero(keys[1:] != keys[:-1])
    return int(changes[-1]) + 1 if len(changes) else 0


def lay_out(df: DataFrame, spec: FoldSpec, num_partitions: int | None = None) -> DataFrame:
    """Range-partition and sort by (key, order), checkpointed to the shared folder."""
    checkpoint_root(df.sparkSession)
    n = num_partitions or shuffle_partitions(df)
    cols = [spec.key, *spec.order]
    sorted_rows = df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
    # Kept as a column: the task that reads a partition later may have another number.
    return sorted_rows.withColumn(PARTITION, F.spark_partition_id()).checkpoint(eager=True)


def _report(spec: FoldSpec, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """(first key, last key, transfer function if they are one and the same, state after the last row) of a partition."""
    first, key, state, transfer, number = None, None, None, None, None
    for pdf in _distinct(batches, spec.dedupe_on):
        number = int(pdf.pop(PARTITION).iloc[0])
        keys = pdf[spec.key].to_numpy()
        run = _last_run(keys)
        if first is None:
            first = keys[0]
            transfer = spec.summarize(pdf) if run == 0 else None
        elif transfer is not None:
            transfer = spec.compose(transfer, spec.summarize(pdf)) if run == 0 and keys[0] == first else None
        goes_on = run == 0 and key is not None and keys[0] == key
        state = spec.state_after(spec.label(pdf.iloc[run:].reset_index(drop=True), state if goes_on else None).iloc[-1])
        key = keys[-1]
    if number is not None:
        yield pd.DataFrame({"pid": [number], "payload": [pickle.dumps((first, key, transfer, state))]})


def _exits(laid: DataFrame, spec: FoldSpec, entries: dict[int, Any]) -> dict[int, Any]:
    """Exit state of single-key partitions from given entry states; only these partitions are read."""
    columns = laid.columns

    def run(rows):
        batches = iter(lambda: [tuple(r) for r in islice(rows, BATCH_ROWS)], [])
        number, state = None, None
        for pdf in _distinct((pd.DataFrame(b, columns=columns) for b in batches), spec.dedupe_on):
            if number is None:
                number = int(pdf[PARTITION].iloc[0])
                state = entries[number]
            state = spec.state_after(spec.label(pdf.drop(columns=PARTITION), state).iloc[-1])
        return [pickle.dumps((number, state))]

    return dict(pickle.loads(p) for p in laid.sparkSession.sparkContext.runJob(laid.rdd, run, sorted(entries)))


def _stitch(laid: DataFrame, spec: FoldSpec) -> dict[int, Any]:
    """Entry state of every partition's first key; None where the key begins there."""
    rows = laid.mapInPandas(lambda batches: _report(spec, batches), "pid int, payload binary").collect()
    reports = sorted((r["pid"], pickle.loads(r["payload"])) for r in rows)
    known: dict[tuple[int, Any], Any] = {}
    while True:
        entry: dict[int, Any] = {}
        unknown: dict[int, Any] = {}
        before, state = None, None
        for pid, (first, last, transfer, begun_afresh) in reports:
            entry[pid] = incoming = state if before is not None and first == before else None
            state, before = begun_afresh, last
            if transfer is not None and incoming is not None:
                try:
                    state = spec.advance(transfer, incoming)
                except OutOfReach:
                    if (pid, incoming) in known:
                        state = known[pid, incoming]
                    else:
                        unknown[pid] = incoming
        if not unknown:
            return entry
        known |= {(pid, unknown[pid]): exit_state for pid, exit_state in _exits(laid, spec, unknown).items()}


def run_fold(df: DataFrame, spec: FoldSpec, num_partitions: int | None = None) -> DataFrame:
    """Apply ``spec`` to every key of ``df`` in (key, order) order; returns labelled rows."""
    laid = lay_out(df, spec, num_partitions)
    entry = _stitch(laid, spec)

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, state = None, None
        for pdf in _distinct(batches, spec.dedupe_on):
            number = int(pdf.pop(PARTITION).iloc[0])
            keys = pdf[spec.key].to_numpy()
            if key is None:
                state = entry.get(number)
            elif keys[0] != key:
                state = None
            labelled = spec.label(pdf, state)
            key, state = keys[-1], spec.state_after(labelled.iloc[-1])
            yield labelled

    return laid.mapInPandas(label, spec.output_schema)
