"""Score the quality of documents with a factorisation machine.

A text becomes a vector: its word distribution over hashed buckets, and
structure statistics such as the shares of capitals, digits and signs.  The
machine adds to a linear score the interaction of every pair of features, as
the inner product of two short learned vectors.  All pairs cost linear time:
half of the squared sum minus the sum of squares, per factor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.words import blocks, filled, split_words
from lakesmith.sources.tables import read_table

WORD_BUCKETS = 1024
#: Structure statistics before the word buckets.
SHAPES = 13
FACTORS = 8
#: Labelled documents that a model is fitted on, at most (some 70 MB of features).
SAMPLE = 16_384
EPOCHS = 30
BATCH = 256
RATE = 0.01
DECAY = 1e-3

_KINDS = np.full(256, 7)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:'?-", b"!|#$%&*<>{}[]=+_~^@/\\\"()`")):
    _KINDS[list(_bytes)] = _kind
_KINDS[:32][_KINDS[:32] == 7] = 6


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of byte kinds, size, word length, repetition, then the word buckets."""
    parts = [np.zeros((0, SHAPES + WORD_BUCKETS), dtype=np.float32)]
    for begin, end in blocks(texts):
        words = split_words(texts.slice(begin, end - begin))
        n, text = end - begin, words.text_of()
        sizes = np.diff(words.first)
        size = np.maximum(sizes, 1)
        counts = np.bincount(text * WORD_BUCKETS + (words.hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=n * WORD_BUCKETS)
        spread = counts.reshape(n, WORD_BUCKETS) / size[:, None]
        edges = np.concatenate([[0], np.cumsum([len(t.encode()) for t in texts.slice(begin, end - begin).to_pylist()])])
        total = np.maximum(np.diff(edges), 1)
        byte_text = np.repeat(np.arange(n), np.diff(edges))
        kinds = np.bincount(byte_text * 8 + _KINDS[words.data], minlength=n * 8).reshape(n, 8) / total[:, None]
        length = np.bincount(text, words.end - words.begin, minlength=n) / size
        again = np.zeros(len(text))
        again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (text[1:] == text[:-1])
        shape = np.column_stack(
            [
                np.sqrt(kinds),
                np.log1p(sizes) / 5,
                length / 8,
                (spread**2).sum(axis=1) * 5,
                np.sqrt(np.bincount(text, again, minlength=n) / size),
                sizes == 0,
            ]
        )
        parts.append(np.hstack([shape, np.sqrt(spread)]).astype(np.float32))
    return np.concatenate(parts)


@dataclass
class FactorisationMachine:
    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row."""
        summed = x @ self.factors
        pairs = 0.5 * (summed**2 - (x**2) @ self.factors**2).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.linear + pairs, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray) -> FactorisationMachine:
    """Fit labels 0 and 1 by gradient steps with adaptive rates; without rows every score is 0.5."""
    random = np.random.default_rng(9)
    model = [np.zeros(1), np.zeros(x.shape[1]), random.normal(0, 0.05, (x.shape[1], FACTORS))]
    slow, fast = [np.zeros_like(p) for p in model], [np.zeros_like(p) for p in model]
    step = 0
    for _ in range(EPOCHS):
        order = random.permutation(len(y))
        for begin in range(0, len(y), BATCH):
            rows = order[begin : begin + BATCH]
            part = x[rows].astype(np.float64)
            machine = FactorisationMachine(model[0][0], model[1], model[2])
            error = (machine.scores(part) - y[rows]) / len(rows)
            summed = part @ model[2]
            slopes = [
                error.sum(keepdims=True),
                part.T @ error + DECAY * model[1],
                part.T @ (error[:, None] * summed) - ((part**2).T @ error)[:, None] * model[2] + DECAY * model[2],
            ]
            step += 1
            for p, g, m, v in zip(model, slopes, slow, fast):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return FactorisationMachine(float(model[0][0]), model[1].astype(np.float32), model[2].astype(np.float32))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> FactorisationMachine:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0 or 1) names.

    Of more than ``sample`` labels those with the smallest hash of their id are
    taken.  Null labels and ids are left out.
    """
    chosen = (
        labels.where("doc_id is not null and label in (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(sample)
        .select("doc_id", F.col("label").cast("int").alias("label"))
    )

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(filled(batch["text"])).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array([r.tobytes() for r in rows], pa.binary())], ["label", "x"])

    table = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(vectors, "label int, x binary").toArrow()
    x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float16).reshape(table.num_rows, SHAPES + WORD_BUCKETS)
    return fit(x, table["label"].to_numpy())


def with_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``docs`` with quality_score, the chance of label 1; a column of that name is replaced.

    Null texts score as empty ones.  All rows and other columns stay.
    """
    docs = docs.drop("quality_score").withColumn("quality_score", F.lit(0.0))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("quality_score")
            texts = filled(batch["text"])
            scores = [model.scores(features(texts.slice(a, b - a))) for a, b in blocks(texts)]
            yield batch.set_column(at, batch.schema.field(at), pa.array(np.concatenate(scores or [[]]).astype(np.float64)))

    return docs.mapInArrow(add, docs.schema)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True for the ids kept from learning, by the checksum of the id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_quality(spark: SparkSession, root: str) -> FactorisationMachine:
    """The model for the quality labels, learned without the held-out third of ids."""
    labels = read_table(spark, root, "labels").where(~held_out(F.col("doc_id"), 3, 1))
    return fit_quality(read_table(spark, root, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document's chance of good quality."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_quality(docs, labelled_quality(spark, root)).select(
        "doc_id",
        held_out(F.col("doc_id"), 3, 1).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )
