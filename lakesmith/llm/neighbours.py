"""Nearest vectors by inner product through multi-index hashing.

Vectors become binary codes: the signs after rotations that are learned so that
the signs lose little.  Each code is cut into bytes, and every byte has an index
from its value to the rows that have it.  If two codes differ in at most r of
their m bytes' bits, some byte differs in at most r / m; looking up all byte
values that near therefore finds every code within radius r.  Those found are
ranked by the inner product of the original vectors.

Vectors are first brought to one length with an added component, so that the
largest inner product is the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakesmith.sources.tables import read_table
from lakesmith.workspace import shared_root

#: Vectors to learn the rotations and the radius from, at most.
SAMPLE = 8192
ROTATIONS = 2
LEARNING_STEPS = 25
#: Share of the sample's true neighbours that the radius covers.
COVERED = 0.98
#: Queries that are sent to all tasks together.
QUERY_BLOCK = 8192
#: Rows indexed together.
INDEX_ROWS = 8192

_DISTANCE = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))


@dataclass
class Codes:
    """Rotations to binary codes, and the radius within which neighbours are looked for."""

    longest: float
    centre: np.ndarray
    rotations: np.ndarray
    radius: int = 0

    def of_rows(self, x: np.ndarray) -> np.ndarray:
        x = x / self.longest
        added = np.sqrt(np.maximum(1 - (x**2).sum(axis=1), 0))
        return self._bytes(np.column_stack([x, added]))

    def of_queries(self, q: np.ndarray) -> np.ndarray:
        q = q / np.linalg.norm(q, axis=1, keepdims=True)
        return self._bytes(np.column_stack([q, np.zeros(len(q))]))

    def _bytes(self, x: np.ndarray) -> np.ndarray:
        return np.packbits((x - self.centre) @ self.rotations > 0, axis=1)


def fit_codes(x: np.ndarray, longest: float, k: int) -> Codes:
    """Alternate between the signs of the rotated sample and the rotation that fits them best."""
    random = np.random.default_rng(3)
    unit = np.column_stack([x / longest, np.sqrt(np.maximum(1 - ((x / longest) ** 2).sum(axis=1), 0))])
    centre = unit.mean(axis=0)
    rotations = []
    for _ in range(ROTATIONS):
        turn = np.linalg.qr(random.normal(size=(unit.shape[1],) * 2))[0]
        for _ in range(LEARNING_STEPS):
            left, _, right = np.linalg.svd((unit - centre).T @ np.sign((unit - centre) @ turn))
            turn = left @ right
        rotations.append(turn)
    codes = Codes(longest, centre, np.hstack(rotations))
    asked = x[: max(1, len(x) // 16)]
    near = np.argsort(-(asked @ x.T), axis=1)[:, 1 : k + 1]
    apart = np.bitwise_count(codes.of_queries(asked)[:, None] ^ codes.of_rows(x)[near]).sum(axis=2)
    codes.radius = int(np.quantile(apart, COVERED, method="higher")) if apart.size else 8 * codes.of_rows(x[:1]).shape[1]
    return codes


class ByteIndex:
    """Rows by the values of each byte of their codes."""

    def __init__(self, codes: np.ndarray, radius: int):
        self.codes, self.radius = codes, radius
        near = _DISTANCE <= radius // codes.shape[1]
        values = np.arange(256)[:, None]
        self.found = []
        for column in codes.T:
            rows = np.packbits(column[None, :] == values, axis=1)
            self.found.append(np.stack([np.bitwise_or.reduce(rows[n]) for n in near]))

    def within(self, query: np.ndarray, least: int) -> np.ndarray:
        """All rows within the radius, or within the smallest radius that has ``least`` rows."""
        probed = reduce(np.bitwise_or, (table[value] for table, value in zip(self.found, query)))
        rows = np.flatnonzero(np.unpackbits(probed, count=len(self.codes)))
        rows = rows[np.bitwise_count(self.codes[rows] ^ query).sum(axis=1) <= self.radius]
        if len(rows) >= min(least, len(self.codes)):
            return rows
        apart = np.bitwise_count(self.codes ^ query).sum(axis=1)
        return np.flatnonzero(apart <= np.partition(apart, min(least, len(apart)) - 1)[min(least, len(apart)) - 1])


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest scores, equal ones by smaller id."""
    if len(scores) > k:
        keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[keep], scores[keep]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each of ``queries`` its ``k`` nearest of ``vectors`` (both vec_id, embedding): query_id, rank, vec_id, score.

    The score is the inner product in double precision; a query never finds its
    own id, equal scores rank by vec_id.  Null or zero vectors, those with null
    or non-finite components and those of another length than the others take
    no part.  Rows that repeat an id are candidates each, a repeated query is
    asked once.  Without vectors or queries there are no rows.
    """
    shared_root(vectors.sparkSession)
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))

    def usable(rows: DataFrame) -> DataFrame:
        return rows.select("vec_id", "embedding").where(
            F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)
        )

    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, v: s + v.cast("double") * v.cast("double")))
    vectors = usable(vectors)
    shape = vectors.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n"), F.max(length).alias("longest")).orderBy(F.desc("n"), "size").first()
    schema = "query_id long, vec_id long, score double"
    if shape is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    same_size = F.size("embedding") == shape["size"]
    vectors = vectors.where(same_size)
    queries = usable(queries).where(same_size).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    codes = fit_codes(_matrix(sample["embedding"].combine_chunks()), shape["longest"], k)

    found = vectors.sparkSession.createDataFrame([], schema)
    count = -(-queries.count() // QUERY_BLOCK)
    for block in range(count):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(count)) == block).toArrow()
        if not asked.num_rows:
            continue
        asked_ids, asked_rows = asked["vec_id"].to_numpy(), _matrix(asked["embedding"].combine_chunks())
        block_of_queries = (asked_ids, asked_rows, codes.of_queries(asked_rows))

        def search(batches: Iterator[pa.RecordBatch], block_of_queries=block_of_queries) -> Iterator[pa.RecordBatch]:
            query_ids, rows, query_codes = block_of_queries
            best = [(np.zeros(0, np.int64), np.zeros(0))] * len(query_ids)
            for batch in batches:
                for start in range(0, batch.num_rows, INDEX_ROWS):
                    part = batch.slice(start, INDEX_ROWS)
                    ids, x = part["vec_id"].to_numpy(), _matrix(part["embedding"])
                    index = ByteIndex(codes.of_rows(x), codes.radius)
                    for i, (own, q, code) in enumerate(zip(query_ids, rows, query_codes)):
                        near = index.within(code, k + 1)
                        near = near[ids[near] != own]
                        scores = (x[near] * q).sum(axis=1)
                        best[i] = _best(np.concatenate([best[i][0], ids[near]]), np.concatenate([best[i][1], scores]), k)
            sizes = [len(b[0]) for b in best]
            columns = [np.repeat(query_ids, sizes), np.concatenate([b[0] for b in best]), np.concatenate([b[1] for b in best])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

        found = found.unionByName(vectors.mapInArrow(search, schema))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding."""
    vectors = read_table(spark, root, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
