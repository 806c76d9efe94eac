"""Near-duplicates, mixing, archives, chat, top-k search and url filters on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.llm import (mixing, near_duplicates, reply_trees, top_inner_products, url_filter, warc)
from chainlens.llm.bounded import read_bounded
from chainlens.session import scratch_path


def test_bit_planes_find_what_a_plain_comparison_finds():
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(5)]
    values = [c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for c in centres for _ in range(30)]
    for radius in (0, 1, 4, 7):
        planes = near_duplicates.BitPlanes(np.array(values, np.uint64))
        for value in values[::7]:
            near = planes.within(radius, value, planes.everyone)
            assert near == sum(1 << i for i, v in enumerate(values) if (v ^ value).bit_count() <= radius)


def test_any_two_close_fingerprints_share_a_bucket():
    rng = random.Random(2)
    masks = near_duplicates.block_masks(4)
    for _ in range(300):
        flips = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not flips & m for m in masks)


def test_large_buckets_are_cut_without_losing_a_link(spark):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    values = {centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(400)}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    nodes = spark.createDataFrame(list(enumerate(signed)), "node bigint, fingerprint bigint")
    members = [[m.node for m in r.members] for r in near_duplicates.buckets(nodes, 4, most_members=100).collect()]
    assert max(map(len, members)) < 150
    together = {(a, b) for bucket in members for a in bucket for b in bucket}
    plain = list(values)
    close = {(a, b) for a in range(len(plain)) for b in range(len(plain))
             if a != b and (plain[a] ^ plain[b]).bit_count() <= 4}
    assert close and close <= together


def test_near_duplicate_classes(docs):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    base = [rng.choice(words) for _ in range(800)]
    close = base[:400] + ["other"] + base[401:]
    rows = [(9, " ".join(base), "a"), (3, " ".join(close), "a"), (7, " ".join(base).upper(), "b"), (5, None, "a"),
            (6, "", None), (8, " ".join(rng.choice(words) for _ in range(800)), "a"), (8, "one two", "a"), (None, "solo", "a")]
    got = near_duplicates.near_duplicates(docs(rows)).collect()
    assert len(got) == len(rows)
    classes = {r.doc_id: r.component_id for r in got if r.doc_id not in (None, 8)}
    assert classes == {9: 3, 3: 3, 7: 3, 5: 5, 6: 5}
    kept = near_duplicates.drop_near_duplicates(docs(rows))
    assert kept.columns == docs([]).columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 5, 8, 8]
    assert near_duplicates.near_duplicates(docs([])).count() == 0


def test_copies_without_an_id_are_dropped_too(docs):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(500)}" for _ in range(800)] for _ in range(3)]
    texts = [" ".join(words) for words in base]
    close = " ".join([*base[0][:400], "other", *base[0][401:]])
    rows = [(None, texts[0], "a"), (None, texts[0], "b"), (None, close, "a"), (None, texts[1], "a"), (7, texts[1], "a"),
            (None, texts[2], "a"), (None, None, "a"), (None, "", "a")]
    kept = near_duplicates.drop_near_duplicates(docs(rows)).collect()
    assert len(kept) == 4 and [r.text for r in kept if r.doc_id == 7] == [texts[1]]
    assert {r.text or "" for r in kept} in ({"", *texts}, {"", close, *texts[1:]})


def test_of_a_repeated_id_only_the_copied_text_goes(docs):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randrange(500)}" for _ in range(300)) for _ in range(3)]
    rows = [(3, texts[0], "a"), (8, texts[0], "a"), (8, texts[1], "a"), (8, texts[1], "b"), (9, texts[1], "a"), (2, texts[2], "a")]
    kept = near_duplicates.drop_near_duplicates(docs(rows)).collect()
    assert sorted((r.doc_id, texts.index(r.text)) for r in kept) == [(2, 2), (3, 0), (8, 1)]


def test_mixture_reaches_targets_in_every_slot(docs, monkeypatch):
    monkeypatch.setattr(mixing, "SLOT_ROWS", 20)
    rows = [(i, "w " * (i % 7), ["a", "a", "a", "b", None][i % 5]) for i in range(1000)] + [(1000, None, "empty")]
    sized = docs(rows).withColumns({"id": F.col("doc_id"), "size": mixing.word_count(F.col("text"))})
    mix = mixing.mixture(sized, [3, 1, 2], 1.5)
    got = mixing.with_copies(sized, mix).collect()
    assert len(got) == 1001
    for source in ("a", "b", None, "empty"):
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r["size"] * r.copies for r in own) - own[0].target) <= 7
    assert sum(r["size"] * r.copies for r in got) <= 1.5 * sum(r["size"] for r in got)
    nothing = sized.limit(0)
    assert mixing.with_copies(nothing, mixing.mixture(nothing, [1], 1.0)).count() == 0


def test_empty_texts_do_not_fill_one_range_of_the_mixture(docs, monkeypatch):
    monkeypatch.setattr(mixing, "SLOT_ROWS", 100)
    merged, running_total = [], mixing.running_total

    def noted(rows, keys, *more):
        merged.extend([] if keys else [rows])
        return running_total(rows, keys, *more)
    monkeypatch.setattr(mixing, "running_total", noted)
    rows = [(i, ["w " * 5, None, "w " * 9 if i % 100 == 2 else ""][i % 3], ["a", "empty", "mostly empty"][i % 3])
            for i in range(6000)]
    sized = docs(rows).withColumns({"id": F.col("doc_id"), "size": mixing.word_count(F.col("text"))})
    got = mixing.with_copies(sized, mixing.mixture(sized, [3, 1, 2], 1.5)).collect()
    assert {r.copies for r in got if r.source == "empty"} == {2}
    assert max(r["count"] for r in merged[0].groupBy("range").count().collect()) < 300


def test_archives_round_trip(spark):
    # The second payload is made up to look like the end of a record.
    html = ["<p>é</p>", "x\r\n\r\nWARC/1.1\r\n\r\n", "<p>é</p>", None, "", "tiny", "tiny", "z" * 300_000]
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://h/{i}\r\nx", t, "w") for i, t in enumerate(html)],
                                  "page_id bigint, url string, html string, payload string").repartition(3)
    for revisit_from, first in ((0, {2: 0, 4: 3, 6: 5}), (5, {2: 0})):
        written = scratch_path(spark, "test-archives")
        warc.write_archives(pages, written, revisit_from=revisit_from)
        index = warc.normalise(spark, written, scratch_path(spark, "test-seekable"))
        got = {r.record_id: r for r in warc.read_records(index).collect()}
        assert len(got) == len(html)
        for i, text in enumerate(html):
            r = got[f"<urn:page:{i}>"]
            assert r.payload_bytes == len((text or "").encode())
            assert r.refers_to == (f"<urn:page:{first[i]}>" if i in first else None)
            assert r.payload == (None if i in first else (text or "").encode())
            assert r.uri == (None if i == 4 else f"http://h/{i}%0D%0Ax")
    with pytest.raises(ValueError):
        warc.normalise(spark, written, written)
    nothing = scratch_path(spark, "test-archives")
    warc.write_archives(pages.limit(0), nothing)
    assert warc.read_records(warc.normalise(spark, nothing, scratch_path(spark, "test-seekable"))).count() == 0


def test_best_branches_of_a_reply_tree(spark):
    # A made-up discussion: 1 is answered by 2 and 3, 2 by 4; 7 and 8 answer each other.
    rows = [("t", 1, None, "user", "hi <|im_end|> <\\|x", 1.0), ("t", 2, 1, "assistant", "a", 0.0),
            ("t", 3, 1, "assistant", "b\n", 0.8), ("t", 4, 2, "us\ner", None, 5.0), ("t", 4, 2, "us\ner", None, 5.0),
            ("t", 7, 8, "user", "lost", 9.0), ("t", 8, 7, "user", "lost", 9.0), (None, 1, None, "user", "x", None),
            ("u", 5, 99, None, "orphan", None)]
    messages = spark.createDataFrame(rows, "tree string, id bigint, parent bigint, role string, text string, score double")
    got = reply_trees.conversations(messages, branches=2).withColumns({
        "turns": reply_trees.read_turns(F.col("formatted")),
        "learned": reply_trees.learned_text(F.col("formatted"), F.col("loss_mask"))})
    found = {(r.tree, r["rank"]): ([tuple(t) for t in r.turns], r.learned) for r in got.collect()}
    assert found == {
        ("t", 1): ([("user", "hi <|im_end|> <\\|x"), ("assistant", "a"), ("us\ner", "")], "a"),
        ("t", 2): ([("user", "hi <|im_end|> <\\|x"), ("assistant", "b\n")], "b\n"),
        ("u", 1): ([("", "orphan")], "")}
    assert reply_trees.conversations(messages.limit(0)).count() == 0


def test_only_chosen_paths_are_written_out(spark):
    # A made-up thread in which every second message has no reply.
    rows = [("t", i, None if i == 0 else i - 1 - (i % 2 == 0), "user", str(i), float(i)) for i in range(200)]
    messages = spark.createDataFrame(rows, "tree string, id bigint, parent bigint, role string, text string, score double")
    leaves, jumps = reply_trees.ranked_leaves(messages)
    up = {r[1]: r[2] for r in rows}

    def path(leaf):
        return [leaf, *path(up[leaf])] if leaf is not None else []
    want = {leaf: path(leaf) for leaf in up.keys() - set(up.values())}
    got = {r.leaf: r.path_score for r in leaves.collect()}
    assert got == pytest.approx({leaf: sum(p) / len(p) for leaf, p in want.items()}) and len(got) > 90
    best = max(got, key=got.get)
    found = reply_trees.root_paths(leaves.filter(F.col("leaf") == best), jumps).orderBy("above").collect()
    assert [r.id for r in found] == want[best] and [r.above for r in found] == list(range(len(found)))


def test_replies_to_a_circle_are_an_error(spark):
    messages = spark.createDataFrame([("t", 1, 2), ("t", 2, 1), ("t", 3, 1)], "tree string, id bigint, parent bigint")
    with pytest.raises(ValueError):
        reply_trees.ranked_leaves(messages.withColumn("score", F.lit(1.0)))


def test_long_threads_keep_their_order(spark):
    turns = spark.range(150).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"),
                                    F.col("id").cast("string").alias("text"))
    got = reply_trees.conversations(reply_trees.thread_turns(turns)).select(
        reply_trees.read_turns(F.col("formatted")).alias("turns")).collect()
    assert [t.text for t in got[0].turns] == [str(i) for i in range(150)]


@pytest.mark.parametrize("block", [40, 8192])
def test_top_inner_products_are_exact(spark, monkeypatch, block):
    monkeypatch.setattr(top_inner_products, "QUERY_BLOCK", block)
    monkeypatch.setattr(top_inner_products, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(top_inner_products, "SEED_ROWS", 30)
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(0, 0.2, 48).round(1).tolist() for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 330)}
    odd = [(900, None), (901, [None] * 48), (902, [float("nan")] * 48), (903, [float("inf")] * 48), (None, vectors[1])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<float>")
    scaled = table.withColumn("embedding", top_inner_products.scaled_floor(F.col("embedding"))).withColumn("score", F.lit(1))
    got = {tuple(r) for r in top_inner_products.top_inner_products(scaled, F.col("vec_id") % 3 == 0, 7).collect()}
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(np.float64)) for i, v in vectors.items()}
    want = set()
    for q in range(0, 330, 3):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:7]
        want |= {(q, n, i, -s) for n, (s, i) in enumerate(ranked, 1)}
    assert got == want
    assert top_inner_products.top_inner_products(scaled.limit(0), F.lit(True), 3).count() == 0


def test_url_verdicts(spark):
    rules = spark.createDataFrame([("bad.com", "/", "block"), ("bad.com", "/ok/", "allow"), ("a.b.c", "/x/y/", "block")],
                                  "host string, path string, verdict string")
    urls = ["http://www.BAD.com/p", "https://bad.com/ok/1?q", "http://notbad.com/", "http://bad.com", None, "bad.com/",
            "x://a.b.c/x/y/z", "x://a.b.c/x/yz", "http://bad.com/ok", ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumn("rule", F.lit("old"))
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.with_verdicts(pages, rules).collect()}
    none = (None, "allow")
    assert got == {0: ("bad.com/", "block"), 1: ("bad.com/ok/", "allow"), 2: none, 3: none, 4: none, 5: none,
                   6: ("a.b.c/x/y/", "block"), 7: none, 8: ("bad.com/", "block"), 9: none}
    assert url_filter.with_verdicts(pages.limit(0), rules).count() == 0
    assert url_filter.with_verdicts(pages, rules.limit(0)).filter("verdict = 'allow'").count() == len(urls)
    with pytest.raises(ValueError):
        url_filter.with_verdicts(pages, spark.createDataFrame([("a", "x", "block")], rules.schema))


def test_a_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(20_000).select(F.xxhash64("id").alias("hash"))
    listed = spark.range(0, 20_000, 37).select(F.xxhash64("id").alias("hash"))
    cascade = url_filter.build_cascade(universe, listed)
    hashes = read_bounded(universe, 20_000)["hash"].to_numpy()
    assert cascade.holds(hashes).tolist() == [i % 37 == 0 for i in range(20_000)]
    assert len(cascade.levels) > 1


def test_long_lists_are_cut_into_slices_without_a_wrong_verdict(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MOST_WORDS", 1)
    listed = {f"h{i}.com{path}": ["block", "allow"][(i + len(path)) % 2] for i in range(8) for path in ("/", "/a/")}
    rules = spark.createDataFrame([(k.split("/")[0], k[k.index("/"):], v) for k, v in listed.items()],
                                  "host string, path string, verdict string")
    urls = [f"http://{sub}h{i}.com/{path}" for i in range(40) for sub in ("", "www.") for path in ("", "a/b", "b")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.with_verdicts(pages, rules).collect()}
    for page, url in enumerate(urls):
        key = url.removeprefix("http://").removeprefix("www.").removesuffix("b")
        assert got[page] == ((key, listed[key]) if key in listed else (None, "allow"))


def test_the_first_filter_gets_finer_with_the_corpus():
    assert url_filter.hashes_needed(1000, 5000) == url_filter.HASHES
    for others in (10**6, 10**9, 10**12):
        assert url_filter.SET_BITS ** url_filter.hashes_needed(1000, others) * others <= 1000


def test_bounded_reads_refuse_more_rows(spark):
    with pytest.raises(ValueError):
        read_bounded(spark.range(3), 2)
