"""Identify the language of texts, also where languages alternate.

A linear-chain conditional random field labels every word.  A word's features
are the word itself (a learned lexicon), its endings, beginnings and inner
three-byte runs, hashed into buckets with one weight per language; learned
transitions say how languages follow each other.  Forward-backward gives each
word's chances, and the language of a text is the one with the largest share of
its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.quality import held_out
from lakesmith.llm.words import Words, blocks, filled, mix, split_words
from lakesmith.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 1 << 16
AFFIX_BYTES = 3
#: Longer texts are labelled in chains of this many words.
CHAIN_WORDS = 128
#: Texts to learn from at most, and the characters taken of each at a hashed place.
SAMPLE = 8192
SNIPPET = 400
#: Training chains: spans of several languages, to learn where they switch.
CHAINS = 8192
TRAIN_WORDS = 32
SPAN_WORDS = (6, 24)
EPOCHS = 6
BATCH = 256
RATE = 0.2

_IS_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


@dataclass
class WordFeatures:
    """Feature buckets: a fixed number per word, and those of its inner runs."""

    fixed: np.ndarray
    run_word: np.ndarray
    run: np.ndarray

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Per word and language the sum of its feature weights."""
        total = weights[self.fixed].sum(axis=1)
        for k in range(weights.shape[1]):
            total[:, k] += np.bincount(self.run_word, weights[self.run, k], minlength=len(total))
        return total


def word_features(words: Words, at: np.ndarray) -> WordFeatures:
    """Features of the words at the positions ``at``."""
    begin, end = words.begin[at], words.end[at]
    found = [words.hashes[at]]
    for n in range(1, AFFIX_BYTES + 1):
        found.append(mix(words.stretch(begin, np.minimum(begin + n, end)) + np.uint64(2 * n)))
        found.append(mix(words.stretch(np.maximum(end - n, begin), end) + np.uint64(2 * n + 1)))
    inner = np.maximum(end - begin - 2, 0)
    run_word = np.repeat(np.arange(len(at)), inner)
    place = np.arange(len(run_word)) - np.repeat(np.cumsum(inner) - inner, inner) + begin[run_word]
    run = words.stretch(place, place + 3)
    bucket = lambda h: (h % np.uint64(BUCKETS)).astype(np.int64)
    return WordFeatures(bucket(np.column_stack(found)), run_word, bucket(run))


def posteriors(scores: np.ndarray, mask: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains: (chain, word, label) chances, and expected moves between labels.

    ``mask`` marks the words of each chain, which come first in its row.
    """
    likely = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves)
    ahead, behind = np.ones_like(likely), np.ones_like(likely)
    ahead[:, 0] = likely[:, 0] / likely[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, scores.shape[1]):
        now = (ahead[:, t - 1] @ step) * likely[:, t]
        ahead[:, t] = now / now.sum(axis=1, keepdims=True)
    for t in range(scores.shape[1] - 2, -1, -1):
        now = (behind[:, t + 1] * likely[:, t + 1]) @ step.T
        behind[:, t] = np.where(mask[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1)
    chances = ahead * behind
    chances /= chances.sum(axis=2, keepdims=True)
    pairs = ahead[:, :-1, :, None] * step * (behind[:, 1:] * likely[:, 1:])[:, :, None, :] if len(scores) <= BATCH else None
    if pairs is not None:
        pairs = (pairs / pairs.sum(axis=(2, 3), keepdims=True))[mask[:, 1:]].sum(axis=0)
    return chances * mask[:, :, None], pairs


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Per text the share of each language among its words with letters."""
        parts = [np.zeros((0, len(self.languages)))]
        for begin, end in blocks(texts):
            words = split_words(texts.slice(begin, end - begin))
            _, first, kind = np.unique(words.hashes, return_index=True, return_inverse=True)
            scores = word_features(words, first).sums(self.weights)[kind]
            text = words.text_of()
            place = np.arange(len(text)) - words.first[text]
            chains = np.cumsum(place % CHAIN_WORDS == 0) - 1
            shape = (int(chains[-1]) + 1 if len(chains) else 0, CHAIN_WORDS)
            grid, mask = np.zeros((*shape, len(self.languages))), np.zeros(shape, dtype=bool)
            at = (chains, place % CHAIN_WORDS)
            grid[at], mask[at] = scores, True
            labels = np.concatenate([posteriors(grid[k : k + 4 * BATCH], mask[k : k + 4 * BATCH], self.moves)[0] for k in range(0, shape[0], 4 * BATCH)] or [grid])[at]
            letters = np.concatenate([[0], np.cumsum(_IS_LETTER[words.data])])
            counts = letters[words.end] > letters[words.begin]
            total = np.column_stack([np.bincount(text, labels[:, k] * counts, minlength=end - begin) for k in range(len(self.languages))])
            parts.append(total / np.maximum(total.sum(axis=1, keepdims=True), 1e-9))
        return np.concatenate(parts)


def fit(snippets: list[str], labels: list[str]) -> LanguageModel | None:
    """Learn from snippets of text in known languages; None without any words."""
    words = split_words(pa.array(snippets, pa.string()))
    languages = sorted(set(labels))
    owned = [np.arange(a, b) for a, b in zip(words.first, words.first[1:])]
    by_language = [[o for o, l in zip(owned, labels) if l == language and len(o)] for language in languages]
    by_language, languages = [b for b in by_language if b], [l for l, b in zip(languages, by_language) if b]
    if not languages:
        return None
    random = np.random.default_rng(2)
    at = np.zeros((CHAINS, TRAIN_WORDS), dtype=np.int64)
    truth = np.zeros((CHAINS, TRAIN_WORDS), dtype=np.int64)
    for chain in range(CHAINS):
        filled_to = 0
        while filled_to < TRAIN_WORDS:
            k = int(random.integers(len(languages)))
            source = by_language[k][int(random.integers(len(by_language[k])))]
            n = min(int(random.integers(*SPAN_WORDS)), len(source), TRAIN_WORDS - filled_to)
            start = int(random.integers(len(source) - n + 1))
            at[chain, filled_to : filled_to + n] = source[start : start + n]
            truth[chain, filled_to : filled_to + n] = k
            filled_to += n
    count = len(languages)
    weights, moves = np.zeros((BUCKETS, count)), np.zeros((count, count))
    seen, seen_moves = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    mask = np.ones((BATCH, TRAIN_WORDS), dtype=bool)
    one = np.eye(count)
    for _ in range(EPOCHS):
        for begin in range(0, CHAINS, BATCH):
            rows, wanted = at[begin : begin + BATCH], truth[begin : begin + BATCH]
            features = word_features(words, rows.ravel())
            chances, pairs = posteriors(features.sums(weights).reshape(*rows.shape, count), mask, moves)
            error = (chances - one[wanted]).reshape(-1, count) / BATCH
            slope = np.column_stack(
                [
                    np.bincount(features.fixed.ravel(), np.repeat(error[:, k], features.fixed.shape[1]), minlength=BUCKETS)
                    + np.bincount(features.run, error[features.run_word, k], minlength=BUCKETS)
                    for k in range(count)
                ]
            )
            true_pairs = np.bincount((wanted[:, :-1] * count + wanted[:, 1:]).ravel(), minlength=count**2).reshape(count, count)
            slope_moves = (pairs - true_pairs) / BATCH
            seen += slope**2
            seen_moves += slope_moves**2
            weights -= RATE * slope / np.sqrt(seen)
            moves -= RATE * slope_moves / np.sqrt(seen_moves)
    return LanguageModel(languages, weights.astype(np.float32), moves)


def fit_languages(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel | None:
    """Learn from ``docs`` (doc_id, text, lang) with text and lang.

    Of more than ``sample`` such rows those with the smallest hash of id and
    text are taken, and of each text ``SNIPPET`` characters at a hashed place.
    """
    draw = F.xxhash64("doc_id", "text")
    place = F.pmod(draw, F.greatest(F.length("text") - SNIPPET, F.lit(1))).cast("int") + 1
    rows = (
        docs.where("text is not null and lang is not null")
        .select(draw.alias("draw"), F.substr("text", place, F.lit(SNIPPET)).alias("snippet"), "lang")
        .orderBy("draw", "lang")
        .limit(sample)
        .collect()
    )
    return fit([r["snippet"] for r in rows], [r["lang"] for r in rows])


def with_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with lang_pred and lang_score, the share of the text's words in that language.

    A text that is null or has no letter, and every text if there is no model,
    is ``und`` with score 0.  Equal shares go to the first name.  All rows and
    other columns stay; columns named like the new ones are replaced.
    """
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    docs = docs.drop("lang_pred", "lang_score").withColumns(
        {"lang_pred": F.when(~has_letter, UNKNOWN), "lang_score": F.lit(0.0)}
    )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = (batch.schema.get_field_index(c) for c in ("lang_pred", "lang_score"))
            predicted, found = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            if model is not None:
                shares = model.shares(filled(batch["text"]))
                unknown = batch["lang_pred"].is_valid().to_numpy(zero_copy_only=False)
                found = np.where(unknown, 0, shares.max(axis=1))
                predicted = [UNKNOWN if u else model.languages[k] for u, k in zip(unknown, shares.argmax(axis=1))]
            batch = batch.set_column(names, batch.schema.field(names), pa.array(predicted, batch.schema.field(names).type))
            yield batch.set_column(scores, batch.schema.field(scores), pa.array(found))

    return docs.mapInArrow(add, docs.schema)


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned without the held-out fifth of ids."""
    docs = read_table(spark, root, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"), 5, 0)))
    return with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "lang_pred", F.col("lang_score").alias("score")
    )
