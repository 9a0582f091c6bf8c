"""Licence scans, spelling variants and hard negatives against plain-Python answers. All rows are made up for the tests."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from pitstop.llm import hard_negatives, license_scan, spelling_variants

NOTICES = [
    (1, "x Licensed under the Apache License, Version 2.0."),
    (2, "Released under the MIT License."),
    (3, "licensed under the GNU General\nPublic -- License, version 3."),
    (4, "mit license MIT LICENSE " * 400),
    (5, "Licensed under CC BY-NC 4.0. See the Apache license"),
    (6, "SPDX-License-Identifier: BSD-3-Clause"),
    (7, "Commit licenses; the emit license; mit lizenz"),
    (8, None), (9, ""), (10, " \n... "), (None, "the MIT license"), (2, "Released under the MIT License."),
    (11, "Mit Öl und MIT LICENSE ünder mit license"),
]


def test_licenses(spark):
    docs = spark.createDataFrame(NOTICES, "doc_id long, text string").withColumn("row", F.lit("x")).withColumn("label", F.lit(1))
    got = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    assert license_scan.scan_licenses(docs).count() == len(NOTICES)
    names = {i: (r["base_labels"], r["labels"]) for i, r in got.items()}
    assert names == {
        1: ("apache", "apache,apache-2.0"), 2: ("mit", "mit"), 3: ("gpl", "gpl,gpl-3.0"), 4: ("mit", "mit"), 5: ("apache", "apache,cc-by-nc-4.0"),
        6: ("", "bsd-3-clause"), 7: ("", ""), 8: ("", ""), 9: ("", ""), 10: ("", ""), None: ("mit", "mit"), 11: ("mit", "mit"),
    }
    places = {i: (r["n_words"], r["n_base"], r["first_word"], r["last_word"]) for i, r in got.items()}
    assert places[4] == (1600, 800, 0, 1598) and places[5] == (11, 1, 9, 9) and places[3] == (9, 1, 4, 4) and places[8] == (0, 0, None, None)
    # A no-break space is part of a word.
    assert places[11] == (7, 1, 5, 5)
    assert got[6]["score"] == 1.0 and got[8]["score"] == 0.0


def test_a_license_is_one_detection_unless_it_stands_elsewhere_too(spark):
    text = "Licensed under the Apache License, Version 2.0 or the Apache License 2.0"
    kept = license_scan.detections(spark.createDataFrame([(1, text)], "doc_id long, text string")).where("kept").collect()
    assert sorted((r["start"], r["end"], r["label"]) for r in kept) == [(0, 8, "apache-2.0"), (10, 14, "apache-2.0")]


def without_options(pattern: str) -> str:
    """The shortest text a name pattern matches: groups and letters with a question mark are left out."""
    pattern = pattern.replace("[cs]", "s").replace(" ?", "")
    while "(" in pattern:
        pattern = re.sub(r"\([^()]*\)\??", "", pattern)
    return re.sub(r".\?", "", pattern)


def test_every_license_name_is_found(spark):
    lines = [line.split(": ") for line in license_scan.NAMES.strip().splitlines()]
    names = [(i, without_options(name), label.lower()) for i, (label, name) in enumerate((label, n) for label, ns in lines for n in ns.split("; "))]
    docs = spark.createDataFrame([(i, name) for i, name, _ in names], "doc_id long, text string")
    got = {r["doc_id"]: r["labels"].split(",") for r in license_scan.scan_licenses(docs).collect()}
    assert len(license_scan.signature_rules()) > 300
    assert [(name, label) for i, name, label in names if label not in got[i]] == []


def one_edit(a: str, b: str) -> bool:
    holes = lambda w: {w[:i] + w[i + 1 :] for i in range(len(w))}
    return a != b and (a in holes(b) or b in holes(a) or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


@pytest.fixture(scope="module")
def counted():
    words = {"".join(w): 5 + (i * 7919) % 400 for i, w in enumerate(product("ab", "aé", "bn", "ac", "ab", "nb", "ax"))}
    chain = {"lettersa": 3000, "lettersab": 500, "letterssab": 60, "letterssabb": 7, "zzzzzz": 5, "zzzzzzz": 5, "zzzzzzzz": 5, "short": 90, "seldomly": 4}
    return words | chain


def test_spelling_variants(spark, counted):
    rows = spark.createDataFrame([(w, n) for w, n in counted.items()] + [(None, 9)], "w string, times int")
    words = rows.select(F.col("w").alias("word"), F.explode(F.array_repeat(F.lit(0), F.col("times"))).alias("n")).withColumn("root", F.lit(1))
    got = {r["word"]: tuple(r)[1:] for r in spelling_variants.spelling_variants(words).collect()}
    n = {w: k for w, k in counted.items() if len(w) >= 6 and k >= 5}
    near = {w: [u for u in n if one_edit(w, u)] for w in n}
    best = {w: min(us, key=lambda u: (-n[u], u.encode())) for w, us in near.items() if us}
    form = {w: b for w, b in best.items() if n[b] >= 5 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    assert got == {w: (form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}
    assert got["letterssabb"][1] == "lettersa"


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "ÀB c-D'é ÿ1x"), (2, None), (3, ""), (None, "Z")], "doc_id long, text string")
    assert Counter((r["doc_id"], r["word"]) for r in spelling_variants.words_of(docs).collect()) == Counter(
        [(1, "Àb"), (1, "c"), (1, "d"), (1, "é"), (1, "ÿ"), (1, "x"), (None, "z")]
    )


def test_hilbert_curve_visits_neighbours():
    for dims, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(product(range(1 << bits), repeat=dims)))
        keys = hard_negatives.hilbert_keys(cells, bits)
        assert len(set(keys)) == len(cells)
        path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def brute_negatives(rows, step):
    known, found = {}, []
    for i, label, v in rows:
        if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v):
            known[i] = (label, np.array(v + [0.0] * (8 - len(v))))
    for a, (label, v) in known.items():
        if a % step:
            continue
        score = {i: int(v @ w) for i, (_, w) in known.items()}
        order = sorted(known, key=lambda i: (-score[i], i))
        for p in [i for i in order if known[i][0] == label and i != a][:5]:
            fit = [i for i in order if known[i][0] != label and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            found += [(a, p, r + 1, i, score[p], score[i]) for r, i in enumerate(fit[:3])]
    return sorted(found)


@pytest.mark.parametrize("block_rows", [16, 8192])
def test_hard_negatives(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(hard_negatives, "SLICE_ROWS", block_rows)
    rng = np.random.default_rng(3)
    rows = [(i, int(min(i % 9, 3)), rng.integers(-3, 6, 8).astype(float).tolist()) for i in range(300)]
    rows += [(300, None, [1.0] * 8), (305, 1, None), (310, 1, [float("nan")] * 8), (315, 2, [None] * 8), (None, 1, [1.0] * 8), (320, 1, [4.0, 5.0]), (325, 2, []), (330, 7, [3.0] * 8)]
    table = spark.createDataFrame(rows + rows[:9], "vec_id long, label int, embedding array<double>").withColumn("block", F.lit("x")).withColumn("rank", F.lit(0))
    got = hard_negatives.hard_negatives(table, F.col("vec_id") % 5 == 0)
    assert sorted(tuple(r) for r in got.collect()) == brute_negatives(rows, 5)


def test_zone_maps_spare_blocks_that_cannot_hold_a_match():
    pack = lambda *v: np.array(v, "<f8").tobytes()
    anchors = pd.DataFrame({"vec_id": [1], "label": [0], "vector": [pack(10, 0)], "positive_scores": [np.array([100.0, np.nan])]})
    zones = pd.DataFrame({"low": [pack(5, -9), pack(0, 0), pack(10, 0), pack(5, 0)], "high": [pack(9, 9), pack(4, 99), pack(12, 1), pack(9, 1)], "first_label": [1, 1, 1, 0], "last_label": [2, 2, 2, 0]})
    assert hard_negatives._meets_window("<f8", 50, 95)(anchors, zones).tolist() == [[True, False, False, False]]


def test_empty_tables_of_the_search_operators(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert license_scan.scan_licenses(docs).count() == 0
    assert spelling_variants.spelling_variants(spelling_variants.words_of(docs)).count() == 0
    assert hard_negatives.hard_negatives(spark.createDataFrame([], "vec_id long, label int, embedding array<float>"), F.lit(True)).count() == 0
