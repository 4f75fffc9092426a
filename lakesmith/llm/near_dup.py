"""Find near-duplicate documents by the word runs they share.

Two documents are linked when the sets of their word shingles have a Jaccard
similarity of at least ``similarity``; groups are the connected components of
these links.

1. Each text becomes its set of hashed shingles and the minima of many
   universal hash functions over that set.  Texts with equal sets form a class,
   of which only one document goes on.
2. Minima are cut into bands.  Classes that agree in a whole band share a
   bucket and are candidates.
3. Candidates whose minima disagree too often, or whose sets differ too much
   for sure, are left out; the others are confirmed on the full sets.
4. Confirmed links are joined to components by large-star and small-star.

A bucket may hold a large share of all classes, so its pairs are never listed.
First each member is linked to one member of its bucket, the hub, which brings
most of a bucket into one component.  What is left between components is
compared in blocks of members, so that no candidate pair stays unseen.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.components import connected_components
from lakesmith.llm.semi_joins import with_partner
from lakesmith.llm.words import blocks, filled, shingles, split_words
from lakesmith.sources.tables import read_table
from lakesmith.workspace import shared_root

#: At a similarity of 0.8 two sets agree in a band of 5 minima with a chance of 0.33, in none of 30 with 7 in a million.
BANDS = 30
BAND_MINIMA = 5
#: Estimates from 150 minima stray by 0.033 (one standard deviation) at a similarity of 0.8.
ESTIMATE_SLACK = 0.17
#: Another round of hubs is worth it while more pairs than this, per bucket member, lie between components.
PAIRS_PER_MEMBER = 32
#: Parts that a set's shingles are dealt to, 64 to a word, to bound how much two sets differ.
PART_WORDS = 16
#: What is compared before the full sets: the minima, which parts hold an odd number of shingles, and the set's size.
SKETCH = np.dtype([("minima", "<u2", BANDS * BAND_MINIMA), ("odd", "<u8", PART_WORDS), ("size", "<i8")])
#: Bucket members that are compared with each other at once (some 60 KB).
BLOCK_MEMBERS = 128
#: Hashes that one pass of the minima holds, sized for a core's cache.
SLICE = 1 << 14


def _universal(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and offsets of ``n`` multiply-shift hash functions."""
    random = np.random.default_rng(80)
    return random.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1), random.integers(
        0, 1 << 63, n, dtype=np.uint64
    )


def minima(sets: list[np.ndarray], n: int) -> np.ndarray:
    """The ``n`` hash minima of each non-empty set, of which 16 bits tell them apart."""
    factors, offsets = _universal(n)
    found = np.empty((len(sets), n), dtype=np.uint16)
    begin = 0
    while begin < len(sets):
        end, held = begin + 1, len(sets[begin])
        while end < len(sets) and held + len(sets[end]) <= SLICE:
            held += len(sets[end])
            end += 1
        values = np.concatenate(sets[begin:end])
        starts = np.cumsum([0, *map(len, sets[begin : end - 1])])
        hashed = np.empty_like(values)
        for k in range(n):
            np.multiply(values, factors[k], out=hashed)
            np.add(hashed, offsets[k], out=hashed)
            # the highest bits are 0 for large sets, the next ones are not
            found[begin:end, k] = (np.minimum.reduceat(hashed, starts) >> np.uint64(32)).astype(np.uint16)
        begin = end
    return found


def sketches_of(sets: list[np.ndarray]) -> np.ndarray:
    """The sketch of each non-empty set."""
    found = np.zeros(len(sets), dtype=SKETCH)
    found["minima"] = minima(sets, BANDS * BAND_MINIMA)
    found["size"] = [len(s) for s in sets]
    parts = np.uint64(64 * PART_WORDS)
    for k, values in enumerate(sets):
        odd = np.bincount((values % parts).astype(np.int64), minlength=int(parts)) & 1
        found["odd"][k] = np.packbits(odd.astype(np.uint8)).view(np.uint64)
    return found


def could_link(a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the sets of sketches ``a`` and ``b`` may reach ``similarity``.

    A part that is odd in one set only holds a shingle that the other lacks, so
    the number of such parts never exceeds the shingles that are in one set only.
    """
    percent = round(similarity * 100)
    differing = np.bitwise_count(a["odd"] ^ b["odd"]).sum(axis=-1, dtype=np.int64)
    possible = differing * (100 + percent) <= (a["size"] + b["size"]) * (100 - percent)
    return possible & ((a["minima"] == b["minima"]).mean(axis=-1) >= similarity - ESTIMATE_SLACK)


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), SKETCH)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    texts = filled(texts)
    for begin, end in blocks(texts):
        runs, first = shingles(split_words(texts.slice(begin, end - begin)), size)
        for k in range(end - begin):
            yield np.unique(runs[first[k] : first[k + 1]])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: n_shingles, digest (of its set) and sketch; null where the set is empty."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch["text"], shingle_words))
            full = [k for k, s in enumerate(sets) if len(s)]
            digests, sketches = [None] * len(sets), [None] * len(sets)
            for k, row in zip(full, sketches_of([sets[k] for k in full])):
                digests[k] = hashlib.blake2b(sets[k].tobytes(), digest_size=16).digest()
                sketches[k] = row.tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, sets), pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "digest", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        prints, "doc_id long, n_shingles long, digest binary, sketch binary"
    )


def _buckets(classes: DataFrame) -> DataFrame:
    """Rows (bucket, band, node) of the buckets that hold several classes."""
    width = 2 * BAND_MINIMA
    keys = F.array(*[F.xxhash64(F.lit(b), F.substring("sketch", b * width + 1, width)) for b in range(BANDS)])
    rows = classes.select(F.posexplode(keys).alias("band", "bucket"), "node")
    shared = rows.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    return with_partner(rows, shared.where("low < high"), "bucket")


def _similar(pairs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """Pairs (u, v) whose sketches may reach ``similarity``."""

    def agree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = could_link(_sketches(batch["a"]), _sketches(batch["b"]), similarity)
            yield batch.select(["u", "v"]).filter(pa.array(keep))

    sides = (sketches.select(F.col("node").alias(n), F.col("sketch").alias(c)) for n, c in (("u", "a"), ("v", "b")))
    return reduce(lambda p, side: p.join(side, side.columns[0]), sides, pairs).select("u", "v", "a", "b").mapInArrow(
        agree, "u long, v long"
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Pairs (u, v) whose full sets reach ``similarity``."""
    percent = round(similarity * 100)

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(shingle_sets(batch["a"], shingle_words), shingle_sets(batch["b"], shingle_words)):
                both = len(a) + len(b) - len(np.union1d(a, b))
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    sides = (texts.select(F.col("node").alias(n), F.col("text").alias(c)) for n, c in (("u", "a"), ("v", "b")))
    return reduce(lambda p, side: p.join(side, side.columns[0]), sides, pairs).select("u", "v", "a", "b").mapInArrow(
        linked, "u long, v long"
    )


def _placed(members: DataFrame, components: DataFrame) -> DataFrame:
    """Members of the buckets that lie in several components, with their own
    component, the bucket's largest (main), its size and its pairs between components."""
    placed = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    sizes = placed.groupBy("bucket", "component").agg(F.count(F.lit(1)).alias("n"))
    buckets = sizes.groupBy("bucket").agg(
        F.sum("n").alias("size"),
        F.sum(F.col("n") * F.col("n")).alias("inside"),
        F.max(F.struct("n", "component"))["component"].alias("main"),
    )
    between = (F.col("size") * F.col("size") - F.col("inside")) / 2
    return placed.join(buckets.select("bucket", "size", "main", between.alias("between")).where("between > 0"), "bucket")


def _hub_pairs(placed: DataFrame, turn: int) -> DataFrame:
    """Link each member to its bucket's hub.  The first round takes the smallest
    member, which most buckets of a group share; later rounds pick by hash."""
    order = F.col("node") if turn == 0 else F.xxhash64("node", F.lit(turn))
    hubs = placed.groupBy("bucket").agg(F.min(F.struct(order.alias("o"), "node", "component")).alias("hub"))
    pairs = placed.join(hubs, "bucket").where("component <> hub.component")
    return pairs.select(F.greatest("node", "hub.node").alias("u"), F.least("node", "hub.node").alias("v")).distinct()


def _similar_between(placed: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """All pairs (u, v) of a bucket's members in different components whose sketches may reach ``similarity``.

    Members are dealt to blocks, those of the main component apart, and every
    two blocks meet but two of the main component.  A pair that shares several
    buckets is given by the one of its first common band.
    """
    block = F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK_MEMBERS)) * 2 + (F.col("component") != F.col("main")).cast("int")
    blocks_ = (
        placed.join(sketches, "node")
        .groupBy("bucket", "band", block.alias("block"))
        .agg(F.collect_list(F.struct("node", "component", "sketch")).alias("members"))
    )
    met = blocks_.alias("a").join(blocks_.alias("b"), "bucket").where("a.block <= b.block and (a.block % 2 = 1 or b.block % 2 = 1)")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            us, vs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            sides = []
            for side in ("a", "b"):
                column = batch[side]
                node, component, sketch = column.flatten().flatten()
                edges = column.offsets.to_numpy() - column.offsets[0].as_py()
                sides.append((edges, node.to_numpy(), component.to_numpy(), _sketches(sketch)))
            for k, (band, same) in enumerate(zip(batch["band"].to_pylist(), batch["same"].to_pylist())):
                (n1, c1, r1), (n2, c2, r2) = (tuple(x[e[k] : e[k + 1]] for x in rest) for e, *rest in sides)
                keep = could_link(r1[:, None], r2[None, :], similarity) & (c1[:, None] != c2[None, :])
                i, j = np.nonzero(np.triu(keep) if same else keep)
                equal = r1["minima"][i] == r2["minima"][j]
                first = equal.reshape(-1, BANDS, BAND_MINIMA).all(axis=2).argmax(axis=1) == band
                i, j = i[first], j[first]
                us.append(np.maximum(n1[i], n2[j]))
                vs.append(np.minimum(n1[i], n2[j]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(us)), pa.array(np.concatenate(vs))], ["u", "v"])

    return met.select(
        "a.band", F.expr("a.block = b.block").alias("same"), F.col("a.members").alias("a"), F.col("b.members").alias("b")
    ).mapInArrow(compare, "u long, v long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): n_shingles, component_id and kept.

    ``component_id`` is the smallest doc_id of the row's group, ``kept`` marks
    the row that has it.  Texts that are null or hold no word are linked with
    nothing.  A row without doc_id is alone, kept, and has no component_id.
    Ids are meant to be unique: of rows that repeat an id, each follows its own
    text.  Other columns are left out; an empty table gives no rows.
    """
    shared_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    sets = prints.where("digest is not null and doc_id is not null")
    classes = sets.groupBy("digest").agg(F.min("doc_id").alias("node"))
    sketches = sets.join(classes, "digest").where("doc_id = node").select("node", "sketch")
    members = _buckets(sketches).checkpoint()
    nodes = members.select("node").distinct()
    sketches = with_partner(sketches, nodes, "node").checkpoint()
    texts = with_partner(docs.select(F.col("doc_id").alias("node"), "text"), nodes, "node").checkpoint()

    placed, turn = members.withColumn("component", F.col("node")), 0
    # each node linked to its component stands for all links found before
    links = None
    while True:
        similar = _similar(_hub_pairs(placed, turn), sketches, similarity)
        found = _confirmed(similar, texts, shingle_words, similarity).checkpoint()
        components = connected_components(found if links is None else links.unionByName(found))
        links = components.select(F.col("node").alias("u"), F.col("component").alias("v"))
        placed = _placed(members, components).checkpoint()
        left = placed.agg(F.count(F.lit(1)).alias("members"), F.sum(F.col("between") / F.col("size")).alias("pairs")).first()
        if not left["members"] or left["pairs"] <= PAIRS_PER_MEMBER * left["members"] or found.count() < left["members"] / 100:
            break
        turn += 1
    if left["members"]:
        similar = _similar_between(placed, sketches, similarity)
        components = connected_components(links.unionByName(_confirmed(similar, texts, shingle_words, similarity)))

    groups = classes.join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (
        prints.select("doc_id", "n_shingles", "digest")
        .join(groups, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    return near_duplicates(read_table(spark, root, "documents"), shingle_words=2)
