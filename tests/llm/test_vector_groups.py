"""Codebooks, centroid clusters and repetition against plain versions, on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlens.llm import centroids, codebooks, repetition


def nearest(vectors, entries):
    distance = np.square(vectors[:, None] - entries).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


def plain_k_means(vectors, entries, rounds):
    entries = entries.copy()
    for _ in range(rounds):
        found, _ = nearest(vectors, entries)
        for e in set(found.tolist()):
            own = vectors[found == e]
            entries[e] = own.sum(axis=0) // len(own)
    return entries, *nearest(vectors, entries)


@pytest.fixture
def vectors():
    """Vectors around a few centres, with ties and copies."""
    rng = np.random.default_rng(3)
    centres = rng.integers(-40, 40, (7, 8))
    found = centres[rng.integers(0, 7, 700)] + rng.integers(-6, 7, (700, 8))
    found[600:] = found[5]
    found[100:160] //= 30
    return found


def test_balls_give_the_nearest_entry_whatever_was_known(vectors):
    rng = np.random.default_rng(4)
    entries = np.concatenate([vectors[:30], vectors[:3], rng.integers(-3, 3, (10, 8))])
    for known in (np.zeros(700, np.int64), rng.integers(0, 43, 700), nearest(vectors, entries)[0]):
        found, distance = codebooks.nearest_entries(vectors, entries, known)
        want = nearest(vectors, entries)
        assert (found == want[0]).all() and (distance == want[1]).all()


def table(spark, vectors, extra=()):
    rows = [(i, v.tolist(), i % 3, "x") for i, v in enumerate(vectors)] + list(extra)
    return spark.createDataFrame(rows, "vec_id bigint, embedding array<bigint>, code int, cluster string").repartition(5)


ODD = [(900, None, 1, "x"), (901, [1] * 7 + [None], 1, "x"), (902, [1, 2], 1, "x"), (903, [], None, None)]


def test_codes_equal_those_of_a_plain_search(spark, vectors):
    found, books = codebooks.compressed(table(spark, vectors, ODD), dimensions=8, parts=4, entries=20, rounds=3)
    assert found.columns == ["vec_id", "cluster", "code", "error"]
    rows = sorted(found.collect())
    assert [r.vec_id for r in rows] == list(range(700))
    codes = np.array([list(r.code) for r in rows])
    for part in range(4):
        own = vectors[:, 2 * part:2 * part + 2]
        entries, want, _ = plain_k_means(own, own[:20], 3)
        assert (books.entries[part] == entries).all() and (codes[:, part] == want).all()
    assert [r.error for r in rows] == np.square(vectors - books.decode(codes)).sum(axis=1).tolist()


def test_clusters_equal_those_of_a_plain_search(spark, vectors):
    found, centres = centroids.clustered(table(spark, vectors, ODD), -F.col("vec_id"), dimensions=8, clusters=9, rounds=4)
    assert found.columns == ["vec_id", "code", "cluster", "distance"]
    want, clusters, distance = plain_k_means(vectors, vectors[::-1][:9], 4)
    assert (centres == want).all()
    assert [(r.vec_id, r.cluster, r.distance) for r in sorted(found.collect())] == list(
        zip(range(700), clusters.tolist(), distance.tolist()))


def test_few_vectors_repeated_ids_and_none_at_all(spark, vectors):
    rows = [(None, [1] * 8, 1, "x"), (4, [3] * 8, 1, "x"), (4, [2] * 8, 1, "x")]
    few = table(spark, vectors[:0], rows)
    coded, books = codebooks.compressed(few, dimensions=8, parts=4)
    assert books.decode(np.array([[0] * 4, [1] * 4, [2] * 4])).tolist() == [[2] * 8, [3] * 8, [1] * 8]
    assert [r.error for r in coded.collect()] == [0, 0, 0]
    found, centres = centroids.clustered(few, F.col("vec_id"), dimensions=8)
    assert centres.tolist() == [[2] * 8, [3] * 8, [1] * 8] and found.filter("distance = 0").count() == 3
    none = few.limit(0)
    assert codebooks.compressed(none, dimensions=8, parts=4)[0].count() == 0
    assert centroids.clustered(none, F.col("vec_id"), dimensions=8)[0].count() == 0


def test_loosening_covers_every_point_of_a_sphere():
    rng = np.random.default_rng(5)
    saved = 0
    for _ in range(60):
        centres = rng.normal(0, 10, (4, 3))
        moved, radii = centres + rng.normal(0, 4, (4, 3)), rng.uniform(0, 9, 4)
        loosen = centroids.loosening(centres, radii, moved)
        points = rng.normal(0, 1, (500, 3))
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        for sphere in range(4):
            at = centres[sphere] + radii[sphere] * points
            closer = np.linalg.norm(at[:, None] - centres, axis=2) - np.linalg.norm(at[:, None] - moved, axis=2)
            assert (closer.max(axis=0) <= loosen[sphere] + 1e-9).all()
        full = np.linalg.norm(moved - centres, axis=1)
        assert (loosen <= full + 1e-9).all()
        saved += (loosen < 0.9 * full).sum()
    assert saved > 200


def test_clear_vectors_are_not_searched_again():
    centres = np.array([[0, 0], [100, 0], [0, 100]])
    vectors = np.array([[1, 2], [98, 1], [3, 97]])
    now = centroids.Clustering(centres, np.zeros(3))
    found, distance, bounds = now.assign(vectors, np.zeros(3, np.int64), np.zeros(3))
    assert found.tolist() == [0, 1, 2] and distance.tolist() == [5, 5, 18]
    again = centroids.Clustering(centres + 1, np.full(3, 2.0)).assign(vectors, found, bounds)
    assert again[0].tolist() == [0, 1, 2] and (again[2] == bounds - 2).all()


def plain_repeats(words, least):
    longest = []
    for i in range(len(words)):
        found = 0
        for j in range(len(words)):
            length = 0
            while i != j and max(i, j) + length < len(words) and words[i + length] == words[j + length]:
                length += 1
            found = max(found, length)
        longest.append(found if found >= least else 0)
    return longest


def test_repeats_equal_those_of_comparing_all_suffixes():
    rng = random.Random(6)
    for _ in range(150):
        words = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randint(0, 40))]
        for least in (1, 3, 5):
            found = repetition.longest_repeats(np.array(words, np.int64), least)
            want = plain_repeats(words, least)
            assert found.tolist() == want
            inside = {k for i, length in enumerate(want) for k in range(i, i + length)}
            assert set(np.flatnonzero(repetition.inside_repeats(found, least)).tolist()) == inside


def test_measures_of_odd_texts(docs, monkeypatch):
    monkeypatch.setattr(repetition, "PIECE_BYTES", 50)
    passage = "one two three four five six seven eight nine"
    rows = [(1, f"{passage} ä\n{passage} ß", "a"), (2, None, "a"), (3, "", "a"), (4, " \n\t\n", "a"),
            (5, "a b #$ é\na b #$ é\n \n \n", "a"), (5, passage, None), (None, "la " * 3000, "a")]
    found = repetition.with_measures(docs(rows), name="score")
    assert found.columns == docs(rows).columns
    got = [tuple(r.score) for r in found.collect()]
    chars = len(passage.replace(" ", ""))
    assert got == [(20, 2 * chars + 2, 0, 0, 18, 2 * chars, 9), (0,) * 7, (0,) * 7, (0,) * 7,
                   (6, 12, 4, 1, 0, 0, 0), (9, chars, 0, 0, 0, 0, 0), (3000, 6000, 0, 0, 3000, 6000, 2999)]
    assert repetition.with_measures(docs([])).count() == 0


def test_repetitive_texts_are_told_from_varied_ones(docs):
    rng = random.Random(7)
    varied = [f"w{rng.randrange(900)}" for _ in range(600)]
    texts = [varied, varied[:20] + varied, varied[:20] * 9 + varied[:50], varied + varied[:120]]
    found = repetition.with_measures(docs([(i, " ".join(t), "a") for i, t in enumerate(texts)]))
    flagged = found.filter(repetition.too_repetitive(F.col("measures"))).select("doc_id").collect()
    assert sorted(r.doc_id for r in flagged) == [2, 3]
