"""Grade how toxic documents are with cumulative-link ordinal regression.

One weighted sum of text features places a document on a scale; learned,
increasing thresholds cut the scale into grades, so that all grades share the
weights: P(grade > k) = sigmoid(score - threshold k).  The sum of these chances
is the expected severity.

Features are the words that toxic and other documents of the sample have most
unequally often, known by 64-bit hashes, so that no rare word hides behind
another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.words import Words, blocks, filled, mix, split_words
from lakesmith.sources.tables import read_table
from lakesmith.workspace import shared_root

#: Words in use, and labelled documents to learn from, at most.
FEATURES = 256
SAMPLE = 16_384
#: Words count as telling from this many uses per toxic or per other text, three at least.
SUPPORT = 0.01
#: Toxic texts have a typical feature this many times as often as others.
TYPICAL = 20
GRADES = 3
STEPS = 400
RATE = 0.1
DECAY = 1e-4


def _word_blocks(texts: pa.Array) -> Iterator[tuple[int, Words]]:
    for begin, end in blocks(texts):
        yield end - begin, split_words(texts.slice(begin, end - begin), at_signs=True)


def vectors(texts: pa.Array, features: np.ndarray) -> np.ndarray:
    """One row per text: the logarithm of one plus each feature's count; ``features`` are sorted hashes."""
    parts = [np.zeros((0, len(features)), dtype=np.float32)]
    for n, words in _word_blocks(texts):
        column = np.minimum(np.searchsorted(features, words.hashes), len(features) - 1)
        used = features[column] == words.hashes
        cells = words.text_of()[used] * len(features) + column[used]
        parts.append(np.log1p(np.bincount(cells, minlength=n * len(features)).reshape(n, -1)).astype(np.float32))
    return np.concatenate(parts)


@dataclass
class OrdinalModel:
    features: np.ndarray
    typical: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceeds(self, texts: pa.Array) -> np.ndarray:
        """Per text the chances that its grade lies above 0, 1, ..."""
        x = with_amounts(vectors(texts, self.features), self.typical)
        return _above(x @ self.weights, self.thresholds)


def with_amounts(x: np.ndarray, typical: np.ndarray) -> np.ndarray:
    """Add whether a text has 1, 2, 4 or 8 uses of typically toxic words: one may be chance, a second tells more than a tenth."""
    uses = np.expm1(x[:, typical]).sum(axis=1)
    return np.column_stack([x, uses[:, None] > np.array([1, 2, 4, 8]) - 0.5]).astype(np.float32)


def _above(score: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(score[:, None] - thresholds, -30, 30)))


def fit(x: np.ndarray, grades: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Weights and increasing thresholds of the largest likelihood, by gradient steps with adaptive rates.

    A grade's chance is P(above the threshold below it) - P(above its own).
    """
    model = np.zeros(x.shape[1] + levels - 1)
    model[x.shape[1]] = 2.0
    slow, fast = np.zeros_like(model), np.zeros_like(model)
    for step in range(1, STEPS + 1):
        weights, thresholds = model[: x.shape[1]], _thresholds(model[x.shape[1] :])
        above = np.column_stack([np.ones(len(x)), _above(x @ weights.astype(np.float32), thresholds), np.zeros(len(x))])
        k = np.arange(len(x))
        upper, lower = above[k, grades], above[k, grades + 1]
        chance = np.maximum(upper - lower, 1e-9)
        up, down = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = np.zeros_like(model)
        slope[: x.shape[1]] = -x.T @ (up - down).astype(np.float32) / len(x) + DECAY * weights
        by_threshold = np.array([(up[grades == t + 1].sum() - down[grades == t].sum()) / len(x) for t in range(levels - 1)])
        # thresholds are sums of positive steps after the first
        later = np.cumsum(by_threshold[::-1])[::-1]
        slope[x.shape[1] :] = later
        slope[x.shape[1] + 1 :] *= np.exp(model[x.shape[1] + 1 :])
        slow += 0.1 * (slope - slow)
        fast += 0.01 * (slope**2 - fast)
        model -= RATE * (slow / (1 - 0.9**step)) / (np.sqrt(fast / (1 - 0.99**step)) + 1e-8)
    return model[: x.shape[1]].astype(np.float32), _thresholds(model[x.shape[1] :])


def _thresholds(steps: np.ndarray) -> np.ndarray:
    return np.cumsum(np.concatenate([steps[:1], np.exp(steps[1:])]))


def telling_words(texts: DataFrame) -> np.ndarray:
    """Hashes of the words that toxic and other texts (text, toxic) use most unequally, by the chi-square measure.

    Uses count once per preceding word: what stands in many copies of a text counts as one use.
    """

    def used(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, done = batch["toxic"].to_numpy(), 0
            for n, words in _word_blocks(filled(batch["text"])):
                before = np.concatenate([[0], words.hashes[:-1]]).astype(np.uint64)
                label = toxic[done + words.text_of()]
                done += n
                _, first = np.unique(mix(before + label.astype(np.uint64)) ^ words.hashes, return_index=True)
                columns = [pa.array(c[first]) for c in (words.hashes.view(np.int64), before.view(np.int64), label.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["word", "before", "toxic"])

    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    clean, toxic = sizes.get(0, 0), sizes.get(1, 0)
    if not clean or not toxic:
        return np.zeros(0, dtype=np.uint64)
    both = F.col("clean") + F.col("toxic")
    expected = both * toxic / (clean + toxic)
    unequal = F.pow(F.col("toxic") - expected, 2) / (expected * (1 - both / (clean + toxic + 1)))
    top = (
        texts.mapInArrow(used, "word long, before long, toxic int")
        .distinct()
        .groupBy("word")
        .agg(F.sum(1 - F.col("toxic")).alias("clean"), F.sum("toxic").alias("toxic"))
        .where((F.col("toxic") >= max(3, SUPPORT * toxic)) | (F.col("clean") >= max(3, SUPPORT * clean)))
        .orderBy(unequal.desc(), "word")
        .limit(FEATURES)
        .collect()
    )
    return np.sort(np.array([r["word"] for r in top], dtype=np.int64).view(np.uint64))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> OrdinalModel | None:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic 0 or 1) names.

    The labels know no severity.  Toxic documents are graded by how many
    features typical of toxic texts they have, in groups of like size, the
    others are grade 0.  Of more than ``sample`` labels those with the smallest hash of
    their id are taken; null labels and ids are left out.  None without both labels.
    """
    shared_root(docs.sparkSession)
    chosen = (
        labels.where("doc_id is not null and toxic in (0, 1)")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(sample)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").checkpoint()
    features = telling_words(texts)
    if not len(features):
        return None

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = vectors(filled(batch["text"]), features).astype(np.float16)
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array([r.tobytes() for r in found], pa.binary())], ["toxic", "x"])

    table = texts.mapInArrow(rows, "toxic int, x binary").toArrow()
    x = np.frombuffer(b"".join(table["x"].to_pylist()), np.float16).reshape(table.num_rows, -1).astype(np.float32)
    toxic = table["toxic"].to_numpy() == 1
    in_toxic, in_clean = (x[toxic] > 0).sum(axis=0), (x[~toxic] > 0).sum(axis=0)
    typical = in_toxic / toxic.sum() > TYPICAL * (in_clean + 0.5) / (~toxic).sum()
    amount = x[:, typical].sum(axis=1)
    cuts = np.quantile(amount[toxic], np.arange(1, GRADES - 1) / (GRADES - 1))
    grades = np.where(toxic, 1 + np.searchsorted(cuts, amount, side="left"), 0)
    return OrdinalModel(features, typical, *fit(with_amounts(x, typical), grades, GRADES))


def with_severity(docs: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """``docs`` with severity, the expected grade, and toxic_chance, the chance of any grade above 0.

    Null and empty texts, and all texts without a model, get 0 for both.  All
    rows and other columns stay; columns named like the new ones are replaced.
    """
    docs = docs.drop("severity", "toxic_chance").withColumns({"severity": F.lit(0.0), "toxic_chance": F.lit(0.0)})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if model is not None:
                texts = filled(batch["text"])
                chances = [model.exceeds(texts.slice(a, b - a)) for a, b in blocks(texts)]
                above = np.concatenate(chances or [np.zeros((0, GRADES - 1))])
                above[pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)] = 0
                for name, values in (("severity", above.sum(axis=1)), ("toxic_chance", above[:, 0])):
                    at = batch.schema.get_field_index(name)
                    batch = batch.set_column(at, batch.schema.field(at), pa.array(values.astype(np.float64)))
            yield batch

    return docs.mapInArrow(add, docs.schema)


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents that are more likely toxic than not, with their expected severity."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = fit_toxicity(docs, read_table(spark, root, "labels"))
    return with_severity(docs, model).where("toxic_chance >= 0.5").select("doc_id", "severity", "toxic_chance")
