"""A quality classifier over pooled random-indexing word vectors.

Random indexing gives every token a fixed sparse random vector and sums, for
each token, the vectors of the tokens around it: tokens used alike end up with
similar sums, without a matrix over the whole vocabulary. A document is the
mean of its tokens' vectors. A network of two layers turns that mean into a
probability, which a temperature fitted on rows kept apart makes honest.

Tokens are runs of letters and digits, or runs of punctuation, and share
``BUCKETS`` rows of the vector table by hash, so the model has one size for
any corpus: about 4 MB. The sums are made over the whole corpus, in one pass that
shuffles at most a row per bucket and task. The network is fitted in one task on
a bounded sample of labelled documents; scoring is one pass without a shuffle.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chainlens.llm.bounded import read_bounded
from chainlens.llm.texts import PASS_BYTES, passes, stretch_hashes
from chainlens.session import ship_package

BUCKETS = 1 << 15
DIMENSIONS = 32
HIDDEN = 24
# How many labelled documents the classifier is fitted on at most.
SAMPLE_ROWS = 12_000
# Tokens whose contexts are added up together: temporary arrays of about 50 MB.
TOKENS_AT_ONCE = 1 << 20

# What each byte belongs to: 0 white space and control characters, 1 letters,
# digits and all of UTF-8 beyond ASCII, 2 punctuation.
_KIND = np.full(256, 2, np.uint8)
_KIND[:33] = 0
_KIND[127:] = 1
_KIND[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = 1


def tokens(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket of each token, first token of each document and the end) for a run of texts.

    A long text, which is a run of its own, is cut at white space and taken in parts.
    """
    if len(offsets) == 2 and len(content) > 2 * PASS_BYTES:
        found, at = [], 0
        while at < len(content):
            to = at + PASS_BYTES
            while to < len(content) and _KIND[content[to]]:
                to += 1
            found.append(_tokens(content[at:to], np.array([0, min(to, len(content)) - at]))[0])
            at = to
        buckets = np.concatenate(found)
        return buckets, np.array([0, len(buckets)])
    return _tokens(content, offsets)


def _tokens(content: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(content):
        return np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = _KIND[content]
    cut = np.empty(len(content), bool)
    cut[0] = True
    np.not_equal(kind[1:], kind[:-1], out=cut[1:])
    cut[offsets[:-1][offsets[:-1] < len(content)]] = True
    starts = np.flatnonzero(cut)
    filled = kind[starts] > 0
    buckets = (stretch_hashes(content, starts) >> np.uint64(49)).astype(np.int64)[filled]
    return buckets, np.searchsorted(starts[filled], offsets)


def index_vectors() -> np.ndarray:
    """The fixed sparse random vector of each bucket: four entries of 1 or -1."""
    rng = np.random.default_rng(7)
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    rows = np.arange(BUCKETS)
    for _ in range(4):
        vectors[rows, rng.integers(0, DIMENSIONS, BUCKETS)] = rng.choice([-1, 1], BUCKETS)
    return vectors


def joined(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several results of ``tokens`` as one."""
    bases = np.cumsum([0, *(len(buckets) for buckets, _ in runs)])
    return (np.concatenate([np.empty(0, np.int64), *(buckets for buckets, _ in runs)]),
            np.concatenate([np.zeros(1, np.int64), *(bounds[1:] + base for (_, bounds), base in zip(runs, bases))]))


def _contexts(buckets: np.ndarray, bounds: np.ndarray, reach: int) -> np.ndarray:
    own = index_vectors()
    document = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    context = np.zeros((BUCKETS, DIMENSIONS), np.int64)
    same = [document[step:] == document[:-step] for step in range(1, reach + 1)]
    for d in range(DIMENSIONS):
        here, around = own[:, d][buckets], np.zeros(len(buckets), np.float32)
        for step in range(1, reach + 1):
            around[step:] += here[:-step] * same[step - 1]
            around[:-step] += here[step:] * same[step - 1]
        context[:, d] = np.bincount(buckets, around, BUCKETS)
    return context


def contexts(columns: Iterable[pa.Array], reach: int = 2) -> np.ndarray:
    """For each bucket, the sum of the index vectors of all tokens within ``reach`` of its tokens.

    These are whole numbers, so sums over parts of a corpus add up to the same
    result however it is cut.
    """
    total, held, size = np.zeros((BUCKETS, DIMENSIONS), np.int64), [], 0
    for texts in columns:
        for run in passes(texts):
            held.append(tokens(*run))
            size += len(held[-1][0])
            if size > TOKENS_AT_ONCE:
                total += _contexts(*joined(held), reach)
                held, size = [], 0
    return total + _contexts(*joined(held), reach) if size else total


def word_vectors(context: np.ndarray) -> np.ndarray:
    """One vector per bucket: half the direction of its context, half that of its own index vector."""
    own = index_vectors()
    context = context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-6)
    own /= np.maximum(np.linalg.norm(own, axis=1, keepdims=True), 1e-6)
    return ((context + own) / 2).astype(np.float32)


def corpus_word_vectors(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Word vectors from all whole texts of ``docs``.

    Each task adds up its own texts and sends at most a row per bucket, so what
    is shuffled and read back does not depend on the length of the texts.
    """
    ship_package(docs.sparkSession)
    names = [f"d{d}" for d in range(DIMENSIONS)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = contexts(batch.column(0) for batch in batches)
        used = np.flatnonzero(total.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used, *total[used].T)], ["bucket", *names])

    parts = docs.select(text_col).mapInArrow(add_up, ", ".join(f"{name} bigint" for name in ["bucket", *names]))
    sums = read_bounded(parts.groupBy("bucket").agg(*[F.sum(name).alias(name) for name in names]), BUCKETS)
    context = np.zeros((BUCKETS, DIMENSIONS), np.int64)
    context[sums["bucket"].to_numpy()] = np.stack([sums[name].to_numpy() for name in names], axis=1)
    return word_vectors(context)


def pooled(buckets: np.ndarray, bounds: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The mean vector of each document and that mean's length; zeros for a document without tokens."""
    counts = np.diff(bounds)
    out = np.zeros((len(counts), DIMENSIONS + 1), np.float32)
    filled = np.flatnonzero(counts)
    if len(filled):
        for d in range(DIMENSIONS):
            column = np.ascontiguousarray(vectors[:, d])
            out[filled, d] = np.add.reduceat(column[buckets], bounds[:-1][filled]) / counts[filled]
    out[:, -1] = np.linalg.norm(out[:, :-1], axis=1)
    return out


@dataclass
class QualityModel:
    """Word vectors, input scaling, two layers and the temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    scale: np.ndarray
    w1: np.ndarray
    b1: np.ndarray
    w2: np.ndarray
    b2: np.ndarray
    temperature: np.ndarray

    def logits(self, features: np.ndarray) -> np.ndarray:
        hidden = np.tanh(((features - self.mean) / self.scale) @ self.w1 + self.b1)
        return hidden @ self.w2 + self.b2

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of label 1 for each text."""
        found = [pooled(*tokens(*run), self.vectors) for run in passes(texts)]
        if not found:
            return np.empty(0)
        return _sigmoid(self.logits(np.concatenate(found)).astype(np.float64) / float(self.temperature))

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez(out, **self.__dict__)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> QualityModel:
        with np.load(io.BytesIO(data)) as stored:
            return cls(**{name: stored[name] for name in stored.files})


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def fit(texts: pa.Array, labels: np.ndarray, vectors: np.ndarray, epochs: int = 60, seed: int = 11) -> QualityModel:
    """Fit a model on ``vectors``, one per bucket; every fifth row sets the temperature instead of the weights.

    Without rows of both labels, all scores equal the share of label 1, or 0.5.
    """
    found = [pooled(*tokens(*run), vectors) for run in passes(texts)]
    x = np.concatenate([np.empty((0, DIMENSIONS + 1), np.float32), *found])
    y = labels.astype(np.float32)
    rng = np.random.default_rng(seed)
    share = float(np.clip(y.mean(), 0.001, 0.999)) if len(y) else 0.5
    model = QualityModel(
        vectors, x.mean(axis=0) if len(x) else np.zeros(DIMENSIONS + 1, np.float32),
        x.std(axis=0) + 1e-6 if len(x) else np.ones(DIMENSIONS + 1, np.float32),
        rng.normal(0, (DIMENSIONS + 1) ** -0.5, (DIMENSIONS + 1, HIDDEN)).astype(np.float32),
        np.zeros(HIDDEN, np.float32), np.zeros(HIDDEN, np.float32),
        np.float32(np.log(share / (1 - share))), np.float32(1))
    aside = np.arange(len(y)) % 5 == 4
    if len(set(y[~aside].tolist())) < 2:
        return model
    _train(model, (x[~aside] - model.mean) / model.scale, y[~aside], epochs, rng)
    if aside.any():
        logits, wanted = model.logits(x[aside]), y[aside]
        def loss(temperature: float) -> float:
            p = np.clip(_sigmoid(logits / temperature), 1e-7, 1 - 1e-7)
            return -float(np.mean(wanted * np.log(p) + (1 - wanted) * np.log(1 - p)))
        model.temperature = np.float32(min(np.geomspace(0.25, 8, 61), key=loss))
    return model


def _train(model: QualityModel, x: np.ndarray, y: np.ndarray, epochs: int, rng: np.random.Generator) -> None:
    """Minimise the cross-entropy with Adam over shuffled batches of 64 rows."""
    names = ["w1", "b1", "w2", "b2"]
    moments = {n: (np.zeros_like(getattr(model, n)), np.zeros_like(getattr(model, n))) for n in names}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(y))
        for at in range(0, len(y), 64):
            step += 1
            rows = order[at:at + 64]
            hidden = np.tanh(x[rows] @ model.w1 + model.b1)
            error = (_sigmoid(hidden @ model.w2 + model.b2) - y[rows]) / len(rows)
            back = np.outer(error, model.w2) * (1 - hidden ** 2)
            slopes = {"w1": x[rows].T @ back + 1e-4 * model.w1, "b1": back.sum(axis=0),
                      "w2": hidden.T @ error + 1e-4 * model.w2, "b2": error.sum()}
            for name in names:
                first, second = moments[name]
                first = 0.9 * first + 0.1 * slopes[name]
                second = 0.999 * second + 0.001 * slopes[name] ** 2
                moments[name] = first, second
                change = (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
                setattr(model, name, (getattr(model, name) - 0.003 * change).astype(np.float32))


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the classifier on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    The word vectors come from the texts of all ``docs``, labelled or not.
    Rows without a label or an id are left out. An id with several labels
    counts once for each.
    """
    vectors = corpus_word_vectors(docs, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    chosen = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(id_col, F.col(label_col).cast("int").alias("_label"))
              .orderBy(F.xxhash64(id_col), "_label").limit(sample_rows))
    sample = (docs.select(id_col, F.col(text_col).alias("_text")).join(F.broadcast(chosen), id_col)
              .select("_text", "_label", F.xxhash64(id_col).alias("_order")))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = list(batches)
        rows = pa.Table.from_batches(found, None if found else pa.schema(
            [("_text", pa.string()), ("_label", pa.int32()), ("_order", pa.int64())]))
        rows = rows.sort_by([("_order", "ascending"), ("_label", "ascending")])
        texts = rows["_text"].cast(pa.large_string()).combine_chunks()
        texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
        model = fit(texts, rows["_label"].to_numpy(), shared.value)
        yield pa.RecordBatch.from_arrays([pa.array([model.to_bytes()], pa.binary())], ["model"])

    fitted = sample.repartition(1).mapInArrow(train, "model binary")
    models = read_bounded(fitted, 1)["model"]
    if not len(models):
        return fit(pa.array([], pa.string()), np.empty(0), vectors)
    return QualityModel.from_bytes(models[0].as_py())


def with_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                 score_col: str = "score") -> DataFrame:
    """``docs`` with the probability that each whole text has label 1.

    Null and empty texts get the score of a text without tokens. Every other
    column stays as it is.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts), pa.float64())

    return docs.withColumn(score_col, score(F.col(text_col)))
