"""The corpus pipeline over made-up documents: copies, nulls, repeated ids, secrets, empty and long texts."""

import collections
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents and labels. Good texts are varied, bad ones are junk."""
    rng = random.Random(9)
    words = [f"{a}{b}{c}" for a in "bdfgkl" for b in "aeiou" for c in ("n", "r", "st")]

    def good(size=80):
        return " ".join(rng.choice(words) for _ in range(size)).capitalize() + "."

    rows = [(i, good(), "en", ["a", "b", None][i % 3], 0) for i in range(150)]
    rows += [(200 + i, " ".join(rng.choice(["$$$", "###", "click!!", "http://x"]) for _ in range(40)), "en", "a", 0) for i in range(100)]
    copied, secret = good(), "password=" + "hunter2hunter2"  # made up for the test
    rows += [(400 + i, copied, "en", "b", 0) for i in range(40)] + [(None, copied, None, "b", None)] * 5
    rows += [(500, f"{good()} {secret} {good()}", "en", "a", 0), (501, None, "en", "a", None), (502, "", None, None, 0),
             (503, good(60_000), "en", "a", 0), (7, good(), "en", "b", 0), (8, rows[8][1], "en", "c", 0)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.withColumns({"_text": F.lit(1), "score": F.lit(2)}).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i < 150), None) for i in [*range(150), *range(200, 300), 999]] + [(None, 1, 0), (3, None, 0)],
                          "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, copied, secret


def test_every_stage_keeps_what_it_should(spark, corpus, tmp_path):
    folder, copied, secret = corpus
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == corpus_pipeline.COLUMNS
        seen[name] = docs.collect()
    good = {r.doc_id for r in seen["quality"]}
    assert len(good & set(range(150))) > 140 and len(good & set(range(200, 300))) < 10
    distinct = seen["near_duplicates"]
    assert [r.doc_id for r in distinct if r.text == copied] == [400]
    ids = collections.Counter(r.doc_id for r in distinct)
    assert ids[7] == 2 and ids[8] == 1 and {r.text for r in distinct} == {r.text for r in seen["quality"]} - (
        {None} if any(r.text == "" for r in distinct) else {""})
    masked = {(r.doc_id, r.source): r for r in seen["secrets"]}
    assert len(seen["secrets"]) == len(distinct) and not any(secret in (r.text or "") for r in masked.values())
    assert all(r.n_chars == len(r.text) for r in masked.values() if r.text is not None)
    taken = collections.Counter(r.doc_id for r in seen["mixture"])
    assert set(taken) <= set(ids) and max(taken.values()) <= 4
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert tokens.columns == ["doc_id", "source", "ids"] and tokens.count() == len(seen["mixture"])


def test_an_empty_corpus(spark, corpus, tmp_path):
    folder = corpus[0]
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
