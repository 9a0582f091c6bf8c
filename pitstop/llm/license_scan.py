"""Licence notices in texts, found by ordered signature rules.

A text is read as lower-case words without punctuation, so "Apache License,
Version 2.0" is ``apache license version 2 0``. Each rule is a pattern over
such words and begins with a fixed word. Two filters keep the patterns away
from most of the text: a document enters only if it holds one of the
``KEYWORDS``, without which no rule can match, and in it only the places
whose word begins some rule are tried, each against the rules of that word.

Rules come in four forms, best first: a machine-readable tag, a grant
("released under ..."), a link, and a bare name. A detection is suppressed if
it lies within another whose form is as good or better. So "Licensed under the
Apache License, Version 2.0" is one detection, not three, and the plain phrase
inside it no longer counts. Everything runs in built-in functions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitstop.llm.words import ascii_lower

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Every rule holds one of these, whatever stands between its words.
KEYWORDS = r"(?i)licen[cs]|spdx|gpl|copyleft|copyright|rights[^a-z0-9]+reserved|commons|public[^a-z0-9]+domain|cc0|wtfpl|\bcc[^a-z0-9]+by|apache|mozilla|bsd|opensource"
REACH_WORDS = 24

# Phrases that always count, wherever they stand, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# SPDX identifier, then the names it goes by: patterns over words.
NAMES = """
0BSD: bsd zero clause license; zero clause bsd
AFL-3.0: academic free license( version| v)? 3 0
AGPL-3.0: gnu affero general public license( version| v)? ?3( 0)?; affero general public license( version| v)? ?3( 0)?; agpl v?3( 0)?; agplv3
Apache-1.1: apache( software)? license( version| v)? 1 1
Apache-2.0: apache( software)? license( version| v)? ?2( 0)?; apache 2 0 license; apache v?2( 0)? licensed?
Artistic-2.0: artistic license( version| v)? 2 0; perl artistic license
BSD-2-Clause: bsd 2 clause( license)?; simplified bsd license; freebsd license; two clause bsd license; 2 clause bsd license
BSD-3-Clause: bsd 3 clause( license)?; new bsd license; modified bsd license; revised bsd license; three clause bsd license; 3 clause bsd license
BSD-4-Clause: bsd 4 clause( license)?; original bsd license; four clause bsd license
BSL-1.0: boost software license( version| v)? ?1( 0)?
BUSL-1.1: business source license( version| v)? 1 1
CC-BY-4.0: cc by 4 0; creative commons attribution 4 0
CC-BY-3.0: cc by 3 0; creative commons attribution 3 0
CC-BY-SA-4.0: cc by sa 4 0; creative commons attribution share ?alike 4 0
CC-BY-SA-3.0: cc by sa 3 0; creative commons attribution share ?alike 3 0
CC-BY-NC-4.0: cc by nc 4 0; creative commons attribution non ?commercial 4 0
CC-BY-NC-SA-4.0: cc by nc sa 4 0; creative commons attribution non ?commercial share ?alike 4 0
CC-BY-NC-ND-4.0: cc by nc nd 4 0; creative commons attribution non ?commercial no ?deriv(ative)?s 4 0
CC-BY-ND-4.0: cc by nd 4 0; creative commons attribution no ?deriv(ative)?s 4 0
CC0-1.0: cc0( 1 0)?; creative commons zero( 1 0)?
CDDL-1.0: common development and distribution license( version| v)?( 1 0)?
CPL-1.0: common public license( version| v)?( 1 0)?
ECL-2.0: educational community license( version| v)? 2 0
EPL-1.0: eclipse public license( version| v)? 1 0
EPL-2.0: eclipse public license( version| v)? 2 0
EUPL-1.2: european union public licen[cs]e( version| v)? 1 2
GFDL-1.3: gnu free documentation license( version| v)?( 1 3)?
GPL-2.0: gnu general public license( version| v)? ?2( 0)?; general public license( version| v)? ?2( 0)?; gnu gpl v?2( 0)?; gpl v?2( 0)?; gplv2
GPL-3.0: gnu general public license( version| v)? ?3( 0)?; general public license( version| v)? ?3( 0)?; gnu gpl v?3( 0)?; gpl v?3( 0)?; gplv3
HPND: historical permission notice and disclaimer license
ICU: icu license
ISC: isc license
LGPL-2.1: gnu lesser general public license( version| v)? 2 1; lesser general public license( version| v)? 2 1; lgpl v?2 1; lgplv2 1
LGPL-3.0: gnu lesser general public license( version| v)? ?3( 0)?; lesser general public license( version| v)? ?3( 0)?; lgpl v?3( 0)?; lgplv3
LPPL-1.3c: latex project public license( version| v)?( 1 3c?)?
MIT: mit licen[cs]e; expat licen[cs]e; mit x11 license
MIT-0: mit no attribution license
MPL-1.1: mozilla public license( version| v)? 1 1
MPL-2.0: mozilla public license( version| v)? 2 0
MS-PL: microsoft public license
NCSA: university of illinois ncsa open source license; ncsa open source license
ODbL-1.0: open database license( version| v)?( 1 0)?; open data commons open database license
OFL-1.1: sil open font license( version| v)?( 1 1)?; open font license( version| v)?( 1 1)?
OpenSSL: openssl license
PDDL-1.0: open data commons public domain dedication
PHP-3.01: php license( version| v)?( 3 01)?
PSF-2.0: python software foundation license( version| v)?( 2( 0)?)?; psf license
PostgreSQL: postgresql license
SSPL-1.0: server side public license( version| v)?( 1)?
Unlicense: unlicense
UPL-1.0: universal permissive license( version| v)?( 1 0)?
Vim: vim license
W3C: w3c software notice and license
WTFPL: wtfpl; do what the fuck you want to public license
X11: x11 license
Zlib: zlib license; zlib libpng license
ZPL-2.1: zope public license( version| v)?( 2 1)?
other-public-domain: dedicated to the public domain; released into the public domain; in the public domain
all-rights-reserved: all rights reserved
"""

# Forms of a detection, best first, with the trust put in each.
FORMS = {"tag": 1.0, "grant": 0.95, "link": 0.9, "name": 0.8, "phrase": 0.6}
GRANTS = "licensed released distributed available provided published offered redistributed covered governed"
UNDER = "( \\w+){0,3} (under|by)( the)?( terms of( the)?)?( gnu)?"


def signature_rules() -> list[dict]:
    """All rules in order: first word, pattern over words, label, rank of the form, trust, and whether it is a plain phrase."""
    rules: dict[tuple[str, str, str], int] = {}

    def add(form: str, label: str, pattern: str) -> None:
        head = pattern.split(" ")[0].split("(")[0].split("?")[0].split("[")[0]
        rules.setdefault((head, pattern, label.lower()), list(FORMS).index(form))

    for line in NAMES.strip().splitlines():
        label, names = line.split(": ")
        spdx = "".join(c if c.isalnum() else " " for c in label.lower())
        add("tag", label, f"spdx license identifier {spdx}( only| or later)?")
        add("link", label, f"opensource org licenses? {spdx}")
        add("link", label, f"spdx org licenses {spdx}")
        if spdx.startswith("cc by"):
            add("link", label, f"creativecommons org licenses {spdx[3:]}")
        for name in names.split("; "):
            add("name", label, name)
            for verb in GRANTS.split():
                add("grant", label, f"{verb}{UNDER} {name}")
    for phrase, label in PHRASES.items():
        add("phrase", label, phrase)
    trust = list(FORMS.values())
    return [
        {"head": head, "pattern": f"^({pattern}) ", "label": label, "rank": rank, "trust": trust[rank], "phrase": rank == len(FORMS) - 1, "place": place}
        for place, ((head, pattern, label), rank) in enumerate(sorted(rules.items(), key=lambda r: r[1]))
    ]


def _rule_table(spark: SparkSession, rules: list[dict]) -> DataFrame:
    """The rules as a table; their number is fixed, so it may be broadcast."""
    schema = "array<struct<head string, pattern string, label string, rank int, trust double, phrase boolean, place int>>"
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rules)), schema)))


def _candidates(text: Column, heads: list[str]) -> Column:
    """Places of the words that begin some rule, each with the words from there on."""
    words = F.regexp_extract_all(ascii_lower(text), F.lit(f"({WORD})"))
    # Binding the words once keeps them from being taken anew for every place.
    found = F.transform(F.array(words), lambda w: F.transform(
        F.filter(F.sequence(F.lit(0), F.size(w) - 1), lambda i: F.get(w, i).isin(heads)),
        lambda i: F.struct(i.alias("start"), F.get(w, i).alias("head"), F.concat(F.array_join(F.slice(w, i + 1, REACH_WORDS), " "), F.lit(" ")).alias("words")),
    ))
    return F.when(text.rlike(KEYWORDS) & text.rlike(WORD), F.get(found, F.lit(0)))


def detections(docs: DataFrame) -> DataFrame:
    """Every document with its detections, one row each: row, doc_id, n_words, start, end, label, trust, phrase, kept.

    ``start`` and ``end`` count words from 0, the end not included; they and what follows are null in the one
    row of a document without detections. ``row`` numbers documents in one run. ``kept`` is false if another
    detection suppresses this one.
    """
    rules = signature_rules()
    text = F.coalesce(F.col("text"), F.lit(""))
    numbered = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"),
        _candidates(text, sorted({r["head"] for r in rules})).alias("found"),
    )
    places = numbered.select("row", "doc_id", "n_words", F.explode_outer("found").alias("at")).select("row", "doc_id", "n_words", "at.*")
    table = F.broadcast(_rule_table(docs.sparkSession, rules)).withColumnRenamed("head", "_head")
    matched = F.call_function("regexp_extract", F.col("words"), F.col("pattern"), F.lit(1))
    found = places.join(table, (F.col("head") == F.col("_head")) & F.call_function("rlike", F.col("words"), F.col("pattern")), "left").select(
        "row", "doc_id", "n_words", F.when(F.col("label").isNotNull(), F.col("start")).cast("long").alias("start"),
        (F.col("start") + F.size(F.split(matched, " "))).cast("long").alias("end"), "label", "rank", "trust", "phrase", "place",
    )
    before = Window.partitionBy("row").orderBy("start", F.desc("end"), "rank", "place").rowsBetween(Window.unboundedPreceding, -1)
    # How far the detections up to here reach that are as good as one of this rank.
    reaches = [F.max(F.when(F.col("rank") <= rank, F.col("end"))).over(before) for rank in range(len(FORMS))]
    reach = F.element_at(F.array(*reaches), F.col("rank") + 1)
    return found.withColumn("kept", F.coalesce(reach < F.col("end"), F.lit(True)) & F.col("label").isNotNull()).drop("rank", "place")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences named in every document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    Takes ``doc_id`` and ``text`` of ``docs``; other columns are not read. ``n_base`` counts the places of
    the plain ``PHRASES``, ``first_word`` and ``last_word`` are the smallest and largest start of them, else
    null, and ``base_labels`` names them. ``labels`` adds those of all detections that are kept; both are
    sorted, without repeats, joined by commas, and empty if there are none. ``score`` is the trust in the best
    detection, 0 without any. A null text is empty. Repeated rows, and rows without an id, are scanned each
    on their own; an empty table gives an empty result.
    """
    base = F.col("phrase")
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    return detections(docs).groupBy("row", "doc_id", "n_words").agg(
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).alias("first_word"),
        F.max(F.when(base, F.col("start"))).alias("last_word"),
        joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined(F.when(base | F.col("kept"), F.col("label"))).alias("labels"),
        F.coalesce(F.max(F.when(base | F.col("kept"), F.col("trust"))), F.lit(0.0)).alias("score"),
    ).drop("row")
