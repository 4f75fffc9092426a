"""Find documents that contain items of a benchmark.

The items form a BM25 inverted index, and every passage of every document
queries it.  A score counts as a share of what the item scores against itself,
so one threshold serves items of any length.  As in block-max WAND, upper
bounds decide what is scored at all: items lie in blocks, each term has its
largest weight per block, and a passage is scored only if the sum of these
weights can reach the threshold in some block.  The bounds of all passages of a
batch are taken together.  Items retrieved this way count as leaked once both
question and answer are found in the document, but for a few edited words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.mixing import word_count
from lakesmith.llm.words import Words, blocks, filled, runs, split_words
from lakesmith.sources.tables import read_table

K1, B = 1.2, 0.75
#: Longest stretch of an item that is retrieved as one.
PIECE_WORDS = 128
#: Words of benchmark text in one index (about 10 MB); a larger benchmark makes several.
INDEX_WORDS = 1 << 18
BLOCKS = 64
SMALLEST_BLOCK = 8
#: Terms in more than this share of the items bound the score by a constant.
COMMON_SHARE = 0.05
RUN_WORDS = 5


@dataclass
class Item:
    item_id: int
    question: np.ndarray
    answer: np.ndarray

    def overlap(self, document: np.ndarray) -> tuple[float, float]:
        """Shares of question and answer that the document has; an empty part has all.

        A part of two to four words is also tried along with the words next to
        it, since a single edit would take a large share of it.
        """
        words = np.concatenate([self.question, self.answer])
        asked, answered = len(self.question), len(self.answer)
        return (
            _share(self.question, words[: max(asked, RUN_WORDS)] if asked > 1 else self.question, document),
            _share(self.answer, words[-max(answered, RUN_WORDS) :] if answered > 1 else self.answer, document),
        )


def _share(part: np.ndarray, widened: np.ndarray, document: np.ndarray) -> float:
    """The share of ``part`` in ``document``, by its runs of words or by the words left unedited, whichever is larger.

    Runs find a part that was torn apart or put in another order, edits one with single words changed.
    """
    size = min(RUN_WORDS, len(part))
    share = float(np.isin(runs(part, size), runs(document, size)).mean()) if size else 1.0
    return share if share == 1 else max(share, _unedited(part, document), _unedited(widened, document))


def _unedited(part: np.ndarray, document: np.ndarray) -> float:
    """1 less the edits per word (replaced, added or removed) that turn ``part`` into the nearest stretch of ``document``."""
    at = np.arange(len(document) + 1)
    edits = np.zeros_like(at)
    for word in part:
        kept = edits[:-1] + (document != word)
        edits += 1
        np.minimum(edits[1:], kept, out=edits[1:])
        edits = np.minimum.accumulate(edits - at) + at
    return float((len(part) - edits.min()) / len(part))


class BenchmarkIndex:
    """Inverted index over pieces of items, with the largest weights per block of pieces."""

    def __init__(self, items: list[Item]):
        self.items = items
        texts = [np.concatenate([i.question, i.answer]) for i in items]
        pieces = [(k, t[b : b + PIECE_WORDS]) for k, t in enumerate(texts) for b in range(0, len(t), PIECE_WORDS)]
        self.item_of = np.array([k for k, _ in pieces])
        lengths = np.array([len(p) for _, p in pieces])
        self.stride = int(lengths.max())
        counted = [np.unique(p, return_counts=True) for _, p in pieces]
        self.terms, term = np.unique(np.concatenate([t for t, _ in counted]), return_inverse=True)
        times = np.concatenate([n for _, n in counted])
        piece = np.repeat(np.arange(len(pieces)), [len(t) for t, _ in counted])
        spread = np.bincount(term)
        rarity = np.log(1 + (len(pieces) - spread + 0.5) / (spread + 0.5))
        length = (1 - B + B * lengths / lengths.mean())[piece]
        weight = rarity[term] * times * (K1 + 1) / (times + K1 * length)
        weight /= np.bincount(piece, weight)[piece]
        by_term = np.argsort(term, kind="stable")
        self.piece, self.weight = piece[by_term], weight[by_term]
        self.first = np.concatenate([[0], np.cumsum(spread)])

        size = max(SMALLEST_BLOCK, -(-len(pieces) // BLOCKS))
        count = -(-len(pieces) // size)
        self.rare = spread <= max(1, COMMON_SHARE * len(pieces))
        self.largest = np.zeros((len(self.terms), count), dtype=np.float32)
        np.maximum.at(self.largest, (term, piece // size), weight)
        common = np.bincount(piece, weight * ~self.rare[term], minlength=len(pieces))
        self.common = np.maximum.reduceat(common, np.arange(0, len(pieces), size))

    def retrieve(self, words: Words, threshold: float) -> set[tuple[int, int]]:
        """Pairs (text, item) of which some passage reaches the threshold.

        Passages are two strides long and begin at every stride, so that each
        piece of an item lies within one.
        """
        term = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        known = self.terms[term] == words.hashes
        per_text = np.diff(words.first)
        steps = -(-per_text // self.stride)
        step_first = np.concatenate([[0], np.cumsum(steps)])
        text = np.repeat(np.arange(len(steps)), steps)
        begin = words.first[text] + (np.arange(len(text)) - step_first[text]) * self.stride
        end = np.minimum(begin + 2 * self.stride, words.first[text + 1])

        bearing = np.flatnonzero(known & self.rare[term])
        bounds = np.zeros((len(text), self.largest.shape[1]), dtype=np.float32)
        edges = np.searchsorted(bearing, np.append(begin, len(term)))
        filled_steps = np.flatnonzero(np.diff(edges))
        if len(filled_steps):
            bounds[filled_steps] = np.add.reduceat(self.largest[term[bearing]], edges[filled_steps])
        follows = np.flatnonzero(text[:-1] == text[1:])
        bounds[follows] += bounds[follows + 1]

        found = set()
        # float32 sums stray by less than the margin
        for k in np.flatnonzero((bounds + self.common >= threshold - 1e-3).any(axis=1)):
            held = slice(begin[k], end[k])
            distinct = np.unique(term[held][known[held]])
            at = np.concatenate([np.arange(self.first[t], self.first[t + 1]) for t in distinct] or [np.zeros(0, int)])
            scores = np.bincount(self.piece[at], self.weight[at])
            found.update((int(text[k]), int(self.item_of[p])) for p in np.flatnonzero(scores >= threshold))
        return found

    def leaks(self, texts: pa.Array, threshold: float, overlap: float) -> Iterator[list[dict]]:
        """For each text the items it contains."""
        texts = filled(texts)
        for begin, end in blocks(texts):
            words = split_words(texts.slice(begin, end - begin), at_signs=True)
            found: list[list[dict]] = [[] for _ in range(begin, end)]
            for k, i in sorted(self.retrieve(words, threshold)):
                item = self.items[i]
                asked, answered = item.overlap(words.hashes[words.first[k] : words.first[k + 1]])
                if min(asked, answered) >= overlap:
                    found[k].append({"item_id": item.item_id, "question_overlap": asked, "answer_overlap": answered})
            yield from found


def _hashes(texts: list[str | None]) -> list[np.ndarray]:
    words = split_words(filled(pa.array(texts, pa.string())), at_signs=True)
    return [words.hashes[a:b] for a, b in zip(words.first, words.first[1:])]


def indexes(items: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes that together hold all items (item_id, question, answer) of ``RUN_WORDS`` words or more."""
    size = word_count(F.col("question")) + word_count(F.col("answer"))
    items = items.select("item_id", "question", "answer", size.alias("size")).where(F.col("size") >= RUN_WORDS)
    parts = -(-(items.agg(F.sum("size")).first()[0] or 0) // INDEX_WORDS)
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("question", "answer"), F.lit(parts)) == part).collect()
        if rows:
            questions, answers = _hashes([r["question"] for r in rows]), _hashes([r["answer"] for r in rows])
            yield BenchmarkIndex([Item(r["item_id"], q, a) for r, q, a in zip(rows, questions, answers)])


LEAK = "struct<item_id:bigint,question_overlap:double,answer_overlap:double>"


def with_leaks(docs: DataFrame, items: DataFrame, threshold: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """``docs`` with ``leaks``, the benchmark items that each text contains.

    ``items`` holds item_id, question and answer.  An item leaks into a text
    when a passage reaches ``threshold`` of the item's own score and the text
    has at least ``overlap`` of its question and of its answer, counted in runs
    of five words or in words left unedited; words end at spaces and ASCII
    signs.  Items of fewer than five words are left out, since they occur by
    chance.  Null and empty texts have no leaks; all rows and columns of
    ``docs`` stay, but for a column named leaks, which is replaced.
    """
    docs = docs.drop("leaks").withColumn("leaks", F.array().cast(f"array<{LEAK}>"))
    for index in indexes(items):
        def add(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.schema.get_field_index("leaks")
                found = index.leaks(batch["text"], threshold, overlap)
                joined = [old + new for old, new in zip(batch["leaks"].to_pylist(), found)]
                yield batch.set_column(at, batch.schema.field(at), pa.array(joined, batch.schema.field(at).type))

        docs = docs.mapInArrow(add, docs.schema)
    return docs


def question_and_answer(benchmark: DataFrame, answer_share: float = 0.25) -> DataFrame:
    """Cut items stored as one text: the last words are the answer, the rest the question."""
    words = F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != "")
    cut = F.size(words) - F.floor(F.size(words) * answer_share).cast("int")
    return benchmark.where("text is not null").select(
        "item_id",
        F.array_join(F.slice(words, F.lit(1), cut), " ").alias("question"),
        F.array_join(F.slice(words, cut + 1, F.size(words)), " ").alias("answer"),
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each document that contains a benchmark item, with the item and how much of it was found."""
    items = question_and_answer(read_table(spark, root, "benchmark"))
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return with_leaks(docs, items).select("doc_id", F.inline("leaks"))
