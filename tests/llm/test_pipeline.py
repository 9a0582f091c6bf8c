"""The corpus pipeline stage by stage. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    pick = random.Random(2)
    prose = lambda: " ".join(pick.choice("sun rain field river stone bread table window garden letter".split()) + pick.choice(["", "s", "y"]) for _ in range(80))
    texts = [prose() for _ in range(40)]
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(100, texts[0], "en", "s0", 1), (101, None, None, None, None), (102, "", "en", "s1", 0), (None, texts[1] + " end", None, "s2", 1)]
    rows += [(103, "$$$ %%% ### " * 60, "en", "s0", 1)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_take_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.dtypes == spark.read.parquet(f"{folder}/documents.parquet").dtypes
    assert 103 not in kept["quality classifier"] and {0, 100} <= kept["quality classifier"]
    assert 0 not in kept["exact dedup"] and 100 in kept["exact dedup"]
    assert kept["byte-level BPE"] == kept["source mix"] and len(kept["source mix"]) > 10


def test_every_stage_takes_an_empty_table(spark, folder):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, spark.createDataFrame([], SCHEMA), folder).isEmpty()
