"""Text operators against plain-Python answers on small rows. All texts, addresses and calls are made up for the tests."""

import base64
import hashlib
import json
import os
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from pitstop.llm import byte_bpe, exact_dedup, html_text, near_dedup, private_data, quality_model, quality_rules, source_mix, substring_dedup, tool_calls

WORDS = [f"w{i}" for i in range(300)]
PASSAGE = " ".join(f"shared{i}" for i in range(30))
TEXTS = [
    None, "", "  \n", "one", "one", "a b c d", "A b c d", "run " * 60, " ".join(WORDS[:90]), " ".join(WORDS[:90]) + " end",
    f"x y {PASSAGE} z", f"{PASSAGE} {PASSAGE}", "ünï cödé 日本 \x1c\xa0 *** | ##", " ".join(WORDS) * 20,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, None if i % 4 == 0 else f"s{i % 3}", i) for i, t in enumerate(TEXTS)]
    # Columns that operators use inside have other meanings here.
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").withColumn("key", F.lit("x")).withColumn("kept", F.lit(0)).cache()


def words(text):
    return (text or "").encode().split()


def test_exact_duplicates(docs, spark):
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[t or ""].append(i * 3)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (max(ids), len(ids), i == max(ids))
            assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    gone = exact_dedup.exact_duplicates(docs, spark.createDataFrame([("one",)], "text string")).where("NOT kept AND group_size = 0")
    assert {r["doc_id"] for r in gone.collect()} == {9, 12}


def test_cuckoo_filter_inserts_deletes_and_overflows():
    keys = np.random.default_rng(1).integers(1, 2**63, 3000).astype(np.uint64)
    small = exact_dedup.CuckooFilter(64)
    assert not small.insert(keys)
    live = exact_dedup.CuckooFilter(4000)
    assert live.insert(keys) and live.contains(keys).all()
    live.delete(keys[:1500])
    assert live.contains(keys[1500:]).all() and live.contains(keys[:1500]).mean() < 0.01


def test_near_duplicates(docs):
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(docs).collect()}
    prints = {}
    for i, t in enumerate(TEXTS):
        w = [x.lower() for x in words(t)]
        shingles = [b" ".join(w[k : k + 4]) for k in range(max(1, len(w) - 3))] if w else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[i * 3] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            label[a] = min(label[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: (r["fingerprint"], r["component_id"]) for i, r in got.items()} == {i: (f"{p:016x}", label[i]) for i, p in prints.items()}


@pytest.mark.parametrize("piece_words", [substring_dedup.PIECE_WORDS, 50, 7])
def test_repeated_passages(docs, piece_words):
    seen, got = set(), {r["doc_id"]: r for r in substring_dedup.without_repeats(docs, piece_words=piece_words).collect()}
    for i, t in enumerate(TEXTS):
        w = words(t)
        cut = set()
        for p in range(len(w) - 19):
            window = tuple(w[p : p + 20])
            cut |= set(range(p, p + 20)) if window in seen else set()
            seen.add(window)
        kept = b" ".join(x for k, x in enumerate(w) if k not in cut)
        assert (got[i * 3]["n_words"], got[i * 3]["n_removed"], got[i * 3]["kept_text"]) == (len(w), len(cut), kept.decode())


def test_quality_measures(docs):
    for r in quality_rules.judge_quality(docs).collect():
        w = words(TEXTS[r["doc_id"] // 3])
        windows = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        covered = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        assert (r["n_words"], r["n_repeat_words"]) == (len(w), len(covered))
        assert r["base_failed"] == (len(w) < 50 or 2 * len(covered) > len(w)) and not (r["base_failed"] and r["kept"])


def test_bpe_equals_tiktoken_and_round_trips(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.encode_documents(docs, path).collect():
        text = TEXTS[r["doc_id"] // 3] or ""
        assert r["ids"] == known.encode_ordinary(text)
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    encoder = byte_bpe.Encoder(byte_bpe.Vocabulary.from_file(path))
    assert np.frombuffer(encoder.encode("=" * 5000), "<u4").tolist() == known.encode_ordinary("=" * 5000)


def test_mix_meets_targets_and_is_repeatable(spark):
    rows = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 50 + 1).cast("int")).alias("text"), F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 2)).alias("source"))
    mixed = source_mix.mixed_sources(rows)
    per_source = mixed.groupBy("source").agg(F.sum("taken").alias("t"), F.first("target").alias("w"), F.first("source_size").alias("s")).collect()
    assert all(abs(r["t"] - r["w"]) <= 100 for r in per_source) and abs(sum(r["w"] - r["s"] for r in per_source)) < 1e-6
    assert mixed.where("taken > 3 * size").isEmpty()
    assert mixed.exceptAll(source_mix.mixed_sources(rows)).isEmpty()


def test_private_data_keeps_reference_and_kind(spark):
    texts = [(1, "Mrs Anna Bell wrote to a.bell@mail.example.com from 203.0.113.9"), (2, "a.bell@mail.example.com, +1 (017) 555-0134"), (3, None), (None, "plain")]
    got = {r["doc_id"]: r["text"] for r in private_data.without_private_data(spark.createDataFrame(texts, "doc_id long, text string"), "k").collect()}
    address = got[2].split(",")[0]
    assert address in got[1] and address != "a.bell@mail.example.com" and got[1].startswith("Mrs ") and "Bell" not in got[1]
    assert "203.0.113.9" not in got[1] and "555-0134" not in got[2] and got[3] is None and got[None] == "plain"


def test_names_keep_reference_without_title_and_plain_phone_numbers_go(spark):
    texts = ["Bell was here. Mrs Anna Bell left; Anna Bell's dog and Bellman stayed with Mrs Clara Bell.", "Mrs Bell and Mr Paul Bell", "Bell rings"]
    phones = ["555-123-4567", "1-800-555-0199", "555.123.4567", "01 23 45 67 89", "030 1234567"]
    kept = ["01-02-2024", "10 000 000", "192-16"]
    rows = list(enumerate(texts + [f"call {p} now" for p in phones] + [f"see {k} now" for k in kept]))
    got = {r["doc_id"]: r for r in private_data.without_private_data(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    first = re.fullmatch(r"(\w+) was here. Mrs (\w+) \1 left; \2 \1's dog and Bellman stayed with Mrs (\w+) \1.", got[0]["text"])
    assert first and first[1] != "Bell" and first[2] not in ("Anna", first[3]) and got[0]["n_replaced"] == 5
    assert re.fullmatch(rf"Mrs {first[1]} and Mr \w+ {first[1]}", got[1]["text"]) and got[2]["text"] == "Bell rings"
    for i, phone in enumerate(phones, len(texts)):
        assert phone not in got[i]["text"] and re.sub("[0-9]", "0", got[i]["text"]) == re.sub("[0-9]", "0", f"call {phone} now")
    assert [got[i]["text"] for i in range(len(rows) - len(kept), len(rows))] == [f"see {k} now" for k in kept]


def test_surrogates_of_long_crowded_and_foreign_addresses(spark):
    crowded = [f"{a}@{b}.xx" for a in range(10) for b in range(10)]
    texts = ["a@" + "x." * 5000 + "org", *crowded, "سلام@example.org", "김민@example.org"]
    got = {r["doc_id"]: r["text"] for r in private_data.without_private_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), "k").collect()}
    assert got[0] != texts[0] and len(got[0]) == len(texts[0])
    assert len({got[i] for i in range(1, 101)}) == 100 and not set(crowded) & set(got.values())
    assert re.fullmatch(r"[\u0600-\u06ff]{4}@\w{7}\.org", got[101]) and re.fullmatch(r"[가-힣]{2}@\w{7}\.org", got[102])


def test_no_private_data_is_left_on_the_way(spark):
    before = "someone.real@mail.example.com"
    private_data.without_private_data(spark.createDataFrame([(1, f"write to {before}")], "doc_id long, text string"), "k").collect()
    root = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert not [f for folder, _, files in os.walk(root) for f in files if before.encode() in open(os.path.join(folder, f), "rb").read()]


def test_small_shares_of_many_documents_are_not_rounded_away(spark):
    share = 5e-7
    chosen = spark.range(40_000_000).where(quality_model._in_share(share, "id")).count()
    assert 5 <= chosen <= 45


def test_page_text(spark):
    page = (
        "<html><head><title>T</title></head><body><header>Site</header><nav>Menu</nav><article><h1>A &amp; B</h1><p>one\n two<p>three <b>four</b>"
        "<div class='comments'>me too</div></article><aside>more</aside><script>var x='<p>';</script><footer>end</footer>"
    )
    rows = [(1, None, page), (2, None, None), (3, "http://h.example", "bare text"), (None, None, ""), (3, "http://h.example", "bare text")]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {(r["page_id"], r["text"]) for r in got} == {(1, "A & B\n\none two\n\nthree four"), (2, ""), (3, "bare text"), (None, "")}
    assert len(got) == 5 and all(r["n_chars"] == len(r["text"]) for r in got)


def test_template_text_of_a_site_is_left_out(spark):
    rows = [(i, "http://h.example/x", f"<body><div><p>story {i}</p></div><div class='x'>Always here</div></body>") for i in range(12)]
    texts = [r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    assert sorted(texts) == sorted(f"story {i}" for i in range(12))


@pytest.mark.parametrize("n_pages", [2, 12])
def test_unmarked_notices_go_once_a_site_has_two_pages(spark, n_pages):
    def texts(site):
        rows = [(i, f"http://{site(i)}.example/", f"<body><div>We use your data well.</div><p>story {i}</p><p>more of {i}</p></body>") for i in range(n_pages)]
        return {r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}

    assert texts(lambda i: "one") == {f"story {i}\n\nmore of {i}" for i in range(n_pages)}
    # Pages of different sites have no template in common.
    assert texts(lambda i: f"site{i}") == {f"We use your data well.\n\nstory {i}\n\nmore of {i}" for i in range(n_pages)}


def test_notice_among_paragraphs_goes_but_shared_quotation_in_articles_stays(spark):
    rows = [(i, "http://a.example/", f"<body><p>story {i}</p><p>All rights kept.</p>{'<p>more</p>' * (i % 3)}</body>") for i in range(12)]
    rows += [(i, "http://b.example/", f"<article><p>story {i}</p><blockquote>To be or not</blockquote></article>") for i in range(20, 25)]
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: "\n\n".join([f"story {i}", *["more"] * (i % 3)]) for i in range(12)} | {i: f"story {i}\n\nTo be or not" for i in range(20, 25)}


@pytest.mark.parametrize("tag", ["div", "form", "li", "span class=ad", "article"])
def test_deep_nesting_takes_little_memory(tag):
    tracemalloc.start()
    page = html_text._parsed("<p>start</p>" + f"<{tag}>" * 20_000 + "<p>end" * 100)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert page.blocks[0][2] == "start" and peak < 30 << 20


def test_copies_of_an_article_are_no_template(spark):
    copied = "<body><div><h1>Storm at sea</h1><p>All boats came home.</p></div></body>"
    rows = [(i, f"http://{host}.example/{i}", copied) for host in ("alone", "mixed") for i in range(12)] + [(7, "http://again.example/7", copied)] * 12
    rows += [(i, f"http://mixed.example/{i}", f"<body><div>note {i}</div></body>") for i in range(20, 32)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["text"] for r in got if r["page_id"] < 20} == {"Storm at sea\n\nAll boats came home."}


@pytest.mark.parametrize(("html", "text"), [
    ("<html><head><title>T</title><body><p>one", "one"),
    ("<head><meta charset=utf-8><title>T</title>\n<p>one", "one"),
    ("<head><title>T</title>one", "one"),
    ("<ul><li class=ad>buy<li>one</ul><p>two", "one\n\ntwo"),
    ("<ul><li>one<ul><li hidden>no</ul>two<li>three</ul>", "one\n\ntwo\n\nthree"),
    ("<table><tr><td class=ad>buy<td>one<tr hidden><td>no<tr><td>two</table>", "one\n\ntwo"),
    ("<dl><dt class=promo>buy<dd>one</dl>", "one"),
    ("<p>one <span class=share>tell all<p>two", "one\n\ntwo"),
    ("<body><form><nav>Menu</nav><article><h1>one</h1><form>Your mail <button>Go</button></form></article></form>", "one"),
    ("<body><form><label>Find</label><input><div><p>one</p><p>two</p></div></form><p>end</p>", "one\n\ntwo\n\nend"),
    ("<body><p>a long enough story</p><form>Your mail <button>Go</button></form>", "a long enough story"),
])
def test_page_text_with_left_out_end_tags_and_forms(html, text):
    assert "\n\n".join(t for _, _, t in html_text._parsed(html).blocks) == text


def test_tool_calls_are_ordered_and_validated(spark):
    calls = [(1, 1, "b", "f", '{"x": {"$result": "a"}}'), (1, 2, "a", "f", '{"x": 1}'), (1, 3, "c", "f", '{"x": "no"}'), (1, 4, "d", "g", "{}"), (1, None, None, "f", "{}")]
    results = [(1, 2, "a", "7"), (1, 3, "b", "text"), (1, 9, "zz", "lost")]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        {"f": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}},
    ).orderBy("position").collect()
    assert [(r["call_id"], r["status"]) for r in linked] == [("a", "ok"), ("b", "ok"), ("c", "invalid_arguments"), ("d", "unknown_tool"), ("zz", "no_call")]
    assert linked[0]["message"] == '{"arguments":{"x":1},"id":"a","name":"f","result":7}'


def test_reused_call_identifiers_pair_up_in_order(spark):
    calls = [(1, 1, "a", "f", '{"x": 1}'), (1, 3, "a", "f", '{"x": 2}'), (1, 3, "a", "f", '{"x": 2}'), (1, 5, "b", "f", '{"x": {"$result": "a"}}'), (1, 7, "a", "f", '{"x": 3}')]
    results = [(1, 4, "a", "20"), (1, 2, "a", "10"), (1, 6, "b", "30"), (1, 8, "b", "40"), (2, 1, "a", "50")]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        {"f": {"type": "object"}},
    ).orderBy("conv_id", "position").collect()
    got = [(r["conv_id"], r["call_id"], r["status"], json.loads(r["message"])["result"]) for r in linked]
    assert got == [(1, "a", "ok", 10), (1, "a", "ok", 20), (1, "b", "ok", 30), (1, "a", "no_result", None), (1, "b", "no_call", 40), (2, "a", "no_call", 50)]


@pytest.mark.parametrize("text", ["[" * 500 + "]" * 500, "[" * 100_000, "[" * 100_000 + "]" * 100_000, r'"\ud83d"', "NaN", "1e999"])
def test_values_that_cannot_be_written_stay_text(text):
    assert tool_calls._parsed(text) == text


def test_repeated_words_compare_whole_hashes(spark, monkeypatch):
    # Neighbours by a few bits of their hash are no repeats: long random texts have many of those.
    monkeypatch.setattr(quality_rules.F, "log2", lambda n: F.lit(58.0))
    text = " ".join(f"w{i}" for i in range(2000)) + " w5 w6 w7 w8"
    row = spark.createDataFrame([(text,)], "text string").select(quality_rules.text_measures(F.col("text"))["n_repeat_words"]).first()
    assert row[0] == 8


def test_classifier_on_held_out_labels(spark, tables):
    folder = tables("sf0.01")
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    scored = quality_model.score_quality(documents, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id")
    clean = scored.where("quality = 1 AND toxic = 0").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    junk = scored.where("quality = 0").agg(F.avg(F.col("kept").cast("int"))).first()[0]
    assert clean > 0.95 and junk < 0.1


@pytest.mark.parametrize("operator", [exact_dedup.exact_duplicates, near_dedup.near_duplicates, substring_dedup.without_repeats, quality_rules.judge_quality, source_mix.mixed_sources, quality_model.score_quality, lambda d: private_data.without_private_data(d, "k"), lambda d: html_text.extract_text(d.selectExpr("doc_id AS page_id", "source AS url", "text AS html"))])
def test_empty_tables(docs, operator):
    assert operator(docs.limit(0)).count() == 0
