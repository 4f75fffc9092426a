"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut whole texts.  Where a token that begins with a space starts at
the same byte in both, the texts are cut into windows, mostly one word each.  The
same windows, as tuples of token ids, come up again and again, so each is aligned
once and then looked up.  Inside a window, groups end where tokens of both sides
end, and two tokens are linked if they share a byte.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakesmith.llm.tokenizers import Tokens, byte_level_tokens, piece_tokens
from lakesmith.llm.words import blocks, filled
from lakesmith.sources.tables import read_table
from lakesmith.workspace import run_folder

#: Token ids that a process remembers alignments of (some 40 bytes each).
REMEMBERED_IDS = 4_000_000
#: Pair tables of up to this many rows (16 bytes each) are broadcast.
BROADCAST_PAIRS = 3_000_000
ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,n:int>>"


class Windows:
    """Numbered windows with their groups and links; ``links`` holds all pairs, window k those from ``begin[k]``.

    A window's key is the bytes of its ids, first those of side a, then those of side b inverted."""

    def __init__(self, a: Tokens, b: Tokens):
        self.sizes = [len(s) for s in a.spelled], [len(s) for s in b.spelled]
        self.names = [f",{n}" for n in range(max(map(len, self.sizes)))]
        self.forget()

    def forget(self) -> None:
        self.places, self.groups, self.held = {}, [], 0
        self.n_groups, self.begin, self.links = array("q"), array("q", [0]), array("q")

    def add(self, key: bytes) -> int:
        """Align a new window: step through both sides, always on the one that is behind."""
        ids, names, (sizes_a, sizes_b), links = memoryview(key).cast("i"), self.names, self.sizes, self.links
        a = [n for n in ids if n >= 0]
        b = [~n for n in ids[len(a) :]]
        text, n_groups, i, j, last = "", 1, 0, 0, len(a) - 1
        m, n = a[0], b[0]
        left, right, ahead = names[m], names[n], sizes_a[m] - sizes_b[n]
        while True:
            links.append(m << 32 | n)
            if ahead < 0:
                i += 1
                m = a[i]
                ahead += sizes_a[m]
                left += names[m]
            elif ahead > 0:
                j += 1
                n = b[j]
                ahead -= sizes_b[n]
                right += names[n]
            else:
                text += f"{left[1:]}|{right[1:]};"
                if i == last:
                    break
                n_groups, i, j = n_groups + 1, i + 1, j + 1
                m, n = a[i], b[j]
                left, right, ahead = names[m], names[n], sizes_a[m] - sizes_b[n]
        self.places[key] = place = len(self.groups)
        self.groups.append(text[:-1])
        self.n_groups.append(n_groups)
        self.begin.append(len(links))
        self.held += len(ids)
        return place

    def find(self, keys: list[bytes]) -> list[int]:
        """The number of each window; new ones are aligned first."""
        if self.held > REMEMBERED_IDS:
            self.forget()
        found = list(map(self.places.get, keys))
        for k, place in enumerate(found):
            if place is None:
                found[k] = self.add(keys[k]) if keys[k] not in self.places else self.places[keys[k]]
        return found


def _stream(ids: list[list[int]], tokens: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All ids in a row, the byte where each token starts, and whether it begins with a space."""
    flat = np.fromiter(chain.from_iterable(ids), np.int32, sum(map(len, ids)))
    sizes = tokens.sizes[flat]
    return flat, np.cumsum(sizes) - sizes, tokens.spaced[flat]


def align_texts(texts: list[str], a: Tokens, b: Tokens, windows: Windows) -> list:
    """The columns of ``ALIGNED`` for ``texts``.  A text that is empty, or that the
    tokens of either side do not spell, has no tokens."""
    spaced = [" " + text for text in texts]
    sides = [a.encode(spaced), b.encode(texts)]
    for k, text in enumerate(spaced):
        whole = text.encode()
        if not text or any(b"".join(map(t.spelled.__getitem__, s[k])) != whole for t, s in zip((a, b), sides)):
            sides[0][k] = sides[1][k] = []
    (flat_a, start_a, mark_a), (flat_b, start_b, mark_b) = (_stream(s, t) for s, t in zip(sides, (a, b)))
    n_a, n_b = (np.array([len(ids) for ids in side], np.int64) for side in sides)
    shared = np.intersect1d(start_a[mark_a], start_b[mark_b], assume_unique=True)
    cut_a, cut_b = np.searchsorted(start_a, shared), np.searchsorted(start_b, shared)
    # texts with tokens begin at a shared start, so no window spans two texts
    first = np.searchsorted(cut_a, np.concatenate([[0], np.cumsum(n_a)]))

    # the ids of each window in a row
    size_a, size_b = np.diff(cut_a, append=len(flat_a)), np.diff(cut_b, append=len(flat_b))
    ids = np.empty(len(flat_a) + len(flat_b), np.int32)
    ids[np.arange(len(flat_a)) + np.repeat(cut_b, size_a)] = flat_a
    ids[np.arange(len(flat_b)) + np.repeat(cut_a + size_a, size_b)] = ~flat_b
    edges = [*((cut_a + cut_b) * 4).tolist(), ids.nbytes]
    found = windows.find(list(map(ids.tobytes().__getitem__, map(slice, edges, edges[1:]))))

    spans = list(zip(first.tolist(), first[1:].tolist()))
    groups = [";".join(map(windows.groups.__getitem__, found[x:y])) for x, y in spans]
    places = np.array(found, np.int64)
    text_of = np.repeat(np.arange(len(texts)), np.diff(first))
    n_groups = np.bincount(text_of, np.array(windows.n_groups)[places], len(texts)).astype(np.int64)
    begin = np.array(windows.begin)
    held = begin[places + 1] - begin[places]
    at = np.repeat(begin[places] - np.cumsum(held) + held, held) + np.arange(held.sum())
    pairs, owner = np.array(windows.links)[at], np.repeat(text_of, held)
    # token ids have 17 bits at most, texts of one block 20
    packed, n = np.unique(owner << 40 | (pairs >> 32) << 20 | (pairs & 0xFFFFFFFF), return_counts=True)
    offsets = np.searchsorted(packed, np.arange(len(texts) + 1) << 40)
    parts = [(packed >> 20) & 0xFFFFF, packed & 0xFFFFF, n]
    links = pa.StructArray.from_arrays([pa.array(p.astype(np.int32)) for p in parts], ["a", "b", "n"])
    return [
        *map(pa.array, (n_a, n_b, n_groups, np.bincount(owner, minlength=len(texts)))),
        pa.array(groups, pa.string()),
        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), links),
    ]


def aligned_tokens(docs: DataFrame, byte_bpe: str, pieces: str) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): row, doc_id, n_a, n_b, n_groups, n_links, groups and links.

    Side a is the byte-level vocabulary in the file ``byte_bpe``, side b the piece
    model in ``pieces``; every worker reads both files.  ``groups`` lists the token
    ids of each group as ``a1,a2|b1;a3|b2,b3``, ``links`` each linked pair of ids
    with its number of links.  Null and empty texts have no tokens.  ``row`` tells
    rows of the same id apart; other columns are left out.
    """
    added = T.StructType.fromDDL(ALIGNED)
    names = added.names

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level_tokens(byte_bpe), piece_tokens(pieces)
        windows = Windows(a, b)
        for batch in batches:
            texts = filled(batch["text"])
            for x, y in blocks(texts):
                columns = align_texts(texts.slice(x, y - x).to_pylist(), a, b, windows)
                ids = [batch[c].slice(x, y - x) for c in ("row", "doc_id")]
                yield pa.RecordBatch.from_arrays([*ids, *columns], ["row", "doc_id", *names])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return rows.mapInArrow(align, T.StructType([*rows.drop("text").schema.fields, *added.fields]))


def pair_weights(aligned: DataFrame) -> DataFrame:
    """Per linked pair of ids (a, b): documents that hold it, and best, 1 if no other b has more for this a."""
    pairs = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("documents")).checkpoint()
    most = pairs.groupBy("a").agg(F.max("documents").alias("most"))
    return pairs.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).cast("int").alias("best"))


def with_agreement(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by n_best, the links that join an a id to its most usual partner, and
    count_sum, the documents that hold the pair summed over all links.

    ``aligned`` is read twice, so it should be saved."""
    weights = pair_weights(aligned).checkpoint()
    small = weights.count() <= BROADCAST_PAIRS
    links = aligned.select("row", F.inline("links")).join(F.broadcast(weights) if small else weights, ["a", "b"])
    sums = links.groupBy("row").agg(
        F.sum(F.col("n") * F.col("best")).alias("n_best"), F.sum(F.col("n") * F.col("documents")).alias("count_sum")
    )
    return aligned.drop("links").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])


def aligned_documents(
    spark: SparkSession, root: str, byte_bpe: str | None = None, pieces: str | None = None
) -> DataFrame:
    """Per document: how a byte-level and a piece tokenizer agree on it.

    The vocabularies default to those in the folder that TOKENIZER_DIR names."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    byte_bpe = byte_bpe or os.path.join(folder, "byte_bpe_50k.json")
    pieces = pieces or os.path.join(folder, "piece_bpe_32k.model")
    path = run_folder(spark, "aligned")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = aligned_tokens(read_table(spark, root, "documents"), byte_bpe, pieces)
    aligned.withColumn("groups_sha256", digest).drop("groups").write.option("compression", "zstd").parquet(path)
    return with_agreement(spark.read.parquet(path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
