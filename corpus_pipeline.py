"""Prepare a corpus of documents for training, from raw texts to a weighted mix.

``STAGES`` lists the steps in order.  Each takes the documents that the step
before it kept, as (spark, docs, folder of tables), and returns those that it
keeps with the same columns; the last adds the copies of the mix.  ``run``
applies them all and saves each step's documents in the shared folder, so that
a step that fails starts from saved data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.decontamination import question_and_answer, with_leaks
from lakesmith.llm.line_dedup import drop_repeated_lines
from lakesmith.llm.mixing import emit_copies, mix
from lakesmith.llm.near_dup import near_duplicates
from lakesmith.llm.quality import fit_quality, with_quality
from lakesmith.sources.tables import read_table
from lakesmith.workspace import run_folder


#: A single edited word changes two shingles of this many words; of longer ones it changes more.
SHINGLE_WORDS = 2


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from the labels, scores below 0.5."""
    labels = read_table(spark, root, "labels").select("doc_id", F.col("quality").alias("label"))
    return with_quality(docs, fit_quality(docs, labels)).where("quality_score >= 0.5").drop("quality_score")


def drop_earlier_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that occur earlier, and documents that lose all their words by it."""
    cleaned = drop_repeated_lines(docs)
    changed = F.col("lines_removed") > 0
    return (
        cleaned.where(~changed | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
        .withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
        .drop("lines_removed")
        .select(docs.columns)
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicates(docs, SHINGLE_WORDS).where("doc_id is not null").groupBy("doc_id").agg(F.max("kept").alias("kept"))
    return docs.join(groups.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    items = question_and_answer(read_table(spark, root, "benchmark"))
    return with_leaks(docs, items).where(F.size("leaks") == 0).drop("leaks")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their target weights."""
    return emit_copies(mix(docs))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_earlier_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mix made from the documents in the folder ``root``."""
    docs, folder = read_table(spark, root, "documents"), run_folder(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
