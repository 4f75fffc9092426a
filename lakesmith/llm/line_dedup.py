"""Remove lines that occur earlier in the corpus, exactly or with one word edited.

Lines are compared word by word.  Two lines lie within one edit if a word of
one can be replaced, added or removed to give the other; then the line without
some word equals the other line, or the other line without the same word.
These shortened lines are hashed as keys, lines with equal keys are joined, and
the edit distance of the joined lines is verified.

Few lines have a close neighbour, so shortened lines are made only where one is
possible: an edit leaves the first or the second half of a line as it is, and
lines that share no half with another line are left out before.
Everything is aggregated by key, so a line that fills a third of the corpus is
one row per task after the first step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.llm.mixing import WORD
from lakesmith.llm.semi_joins import might_match, with_partner
from lakesmith.sources.tables import read_table
from lakesmith.workspace import shared_root

#: Shorter lines are removed only as exact copies.
MIN_EDIT_WORDS = 5

TEXT_KEY = ["unnamed", "id", "body"]
ORDER = [*TEXT_KEY, "position"]
LINE = ["h1", "h2"]
#: Running values are made in blocks of this length, so that long lines take about linear time.
BLOCK_WORDS = 64


def _text_key() -> list[Column]:
    """Names a text and gives its place in the corpus: by doc_id, null last."""
    return [
        F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64("text").alias("body"),
    ]


def _first() -> Column:
    return F.min(F.struct(*ORDER)).alias("first")


def _words(line: Column) -> Column:
    """The words of a line; without tabs and the like a cut at every space will do, which is faster."""
    plain = F.array_remove(F.split(line, " "), "")
    return F.when(line.rlike(r"[\x09-\x0D]"), F.regexp_extract_all(line, F.lit(WORD), F.lit(0))).otherwise(plain)


def _halves() -> Column:
    """Hashes of the halves of ``words``, cut as a line of this length and of one word less.

    Lines within one edit share one: cut by the length of the shorter line, the
    half without the edit is the same in both.
    """
    n, keys = F.size("words"), []
    for base in (n, n - 1):
        half = F.floor(base / 2).cast("int")
        keys.append(F.xxhash64(base, F.lit("first"), F.slice("words", F.lit(1), half)))
        keys.append(F.xxhash64(base, F.lit("second"), F.slice("words", n - (base - half) + 1, base - half)))
    return F.array(*keys)


def _xor(a: Column, b: Column) -> Column:
    return a.bitwiseXOR(b)


def _combined(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), _xor)


def _combined_before(values: Column) -> Column:
    """For each of ``values`` all values before it, combined; ``values`` is not empty."""

    def running(part: Column) -> Column:
        start = F.struct(F.array().cast("array<bigint>").alias("found"), F.lit(0).cast("long").alias("now"))
        return F.aggregate(
            part,
            start,
            lambda s, v: F.struct(F.array_append(s["found"], s["now"]).alias("found"), _xor(s["now"], v).alias("now")),
            lambda s: s["found"],
        )

    starts = F.sequence(F.lit(1), F.size(values), F.lit(BLOCK_WORDS))
    parts = F.transform(starts, lambda at: F.slice(values, at, F.lit(BLOCK_WORDS)))
    earlier = running(F.transform(parts, _combined))
    in_blocks = F.zip_with(parts, earlier, lambda part, e: F.transform(running(part), lambda v: _xor(v, e)))
    return F.when(F.size(values) <= BLOCK_WORDS, running(values)).otherwise(F.flatten(in_blocks))


def within_one_edit(a: Column, b: Column) -> Column:
    """True if one word replaced, added or removed at most turns array ``a`` into ``b``.

    The equal words before the first and after the last difference must be all
    but one of the longer array.
    """

    def first_difference(x: Column, y: Column) -> Column:
        return F.array_position(F.zip_with(x, y, lambda p, q: p.eqNullSafe(q)), False)

    from_left, from_right = first_difference(a, b), first_difference(F.reverse(a), F.reverse(b))
    return (from_left == 0) | (from_left + from_right - 2 >= F.greatest(F.size(a), F.size(b)) - 1)


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` occurs with several lines."""
    keys = rows.groupBy(key).agg(F.min("h1").alias("low"), F.max("h1").alias("high"))
    return with_partner(rows, keys.where("low < high"), key)


def _hashed_lines(docs: DataFrame) -> DataFrame:
    """Each line's place, words and hashes."""
    return (
        docs.select(*_text_key(), F.split("text", "\n").alias("lines"))
        .select(*TEXT_KEY, F.posexplode("lines").alias("position", "line"))
        .select(*ORDER, _words(F.col("line")).alias("words"))
        .where(F.size("words") > 0)
        .select(*ORDER, "words", F.xxhash64("words").alias("h1"), F.xxhash64(F.lit(1), "words").alias("h2"))
    )


def _edited_lines(all_lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Hashes (h1, h2) of the lines that an earlier line is one edit away from."""
    halves = all_lines.select("h1", F.explode("halves").alias("half"))
    possible = with_partner(all_lines, _shared(halves, "half").select("h1").distinct(), "h1").groupBy(*LINE).agg(_first()).checkpoint()
    # only documents in which such a line is first are split into lines again
    named = docs.select("doc_id", "text", F.coalesce("doc_id", F.lit(0)).alias("id"))
    holders = might_match(named, possible.select("first.id"), "id")
    lines = (
        with_partner(_hashed_lines(holders), possible.select("h1").distinct(), "h1")
        .join(possible, LINE)
        .where(F.struct(*ORDER) == F.col("first"))
        .select(*LINE, "first", "words")
        .checkpoint()
    )

    # A shortened line is hashed by word and place; the words after the cut move up by one.
    codes = (
        lines.select(*LINE, "first", F.transform("words", lambda w: F.xxhash64(w)).alias("codes"))
        .withColumn("moved", F.transform("codes", lambda c, i: F.xxhash64(c, i - 1)))
        .withColumn("change", F.zip_with("moved", F.transform("codes", lambda c, i: F.xxhash64(c, i)), _xor))
        .withColumn("all_moved", _combined(F.col("moved")))
        .withColumn("before", _combined_before(F.col("change")))
    )
    unmoved = _xor(F.col("all_moved"), _combined(F.col("change")))
    whole = F.array(F.struct(F.lit(0).alias("cut"), F.xxhash64(F.size("codes"), unmoved).alias("key")))
    left = F.zip_with("before", "moved", lambda b, m: _xor(_xor(b, m), F.col("all_moved")))
    shortened = F.transform(
        left, lambda k, i: F.struct((i + 1).alias("cut"), F.xxhash64(F.size("codes") - 1, k).alias("key"))
    )
    variants = codes.select(*LINE, "first", F.inline(F.concat(whole, shortened)))
    joined = _shared(variants, "key")

    # The earliest line of each key, always a neighbour: among those cut at the same word, those left whole, and those cut.
    by_cut = joined.groupBy("key", "cut").agg(F.min(F.struct("first", *LINE)).alias("same_cut"))
    by_key = by_cut.groupBy("key").agg(
        F.min(F.when(F.col("cut") == 0, F.col("same_cut"))).alias("whole"),
        F.min(F.when(F.col("cut") > 0, F.col("same_cut"))).alias("shortened"),
    )
    others = F.when(F.col("cut") > 0, F.array("same_cut", "whole")).otherwise(F.array("shortened"))
    pairs = (
        joined.join(by_cut, ["key", "cut"])
        .join(by_key, "key")
        .select(*LINE, "first", F.explode(others).alias("other"))
        .where("other.first < first")
        .select(*LINE, F.col("other.h1").alias("o1"), F.col("other.h2").alias("o2"))
        .distinct()
    )
    other = lines.select(F.col("h1").alias("o1"), F.col("h2").alias("o2"), F.col("words").alias("other_words"))
    return (
        pairs.join(lines.select(*LINE, "words"), LINE)
        .join(other, ["o1", "o2"])
        .where(within_one_edit(F.col("words"), F.col("other_words")))
        .select(*LINE)
        .distinct()
    )


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) without the lines that occur earlier; adds lines_removed.

    Documents are ordered by doc_id, null last, and lines by their place.  A
    line goes if an earlier line has the same words or, for lines of five words
    or more, is one edited word away.  Lines without words stay.  The other
    lines keep their characters and order; a text may become empty.  Rows
    that repeat both id and text count as one document and keep the same lines.
    Null texts stay null.  Other columns stay, but for lines_removed, which is
    replaced.
    """
    shared_root(docs.sparkSession)
    halves = F.when(F.size("words") >= MIN_EDIT_WORDS, _halves())
    lines = _hashed_lines(docs).select(*ORDER, *LINE, halves.alias("halves")).checkpoint()
    edited = _edited_lines(lines, docs).withColumn("edited", F.lit(True))
    classes = lines.groupBy(*LINE).agg(_first(), F.count(F.lit(1)).alias("copies"))
    repeated = classes.join(edited, LINE, "left").where("copies > 1 or edited")
    gone = (
        lines.select(*ORDER, *LINE)
        .join(repeated, LINE)
        .where(F.coalesce("edited", F.lit(False)) | (F.struct(*ORDER) > F.col("first")))
        .groupBy(*TEXT_KEY)
        .agg(F.collect_set("position").alias("gone"))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("gone"))
    named = docs.drop("lines_removed").select(
        F.struct(*[c for c in docs.columns if c not in ("text", "lines_removed")]).alias("_doc"),
        F.split("text", "\n").alias("_lines"),
        *_text_key(),
    )
    text = F.when(F.col("gone").isNull(), F.array_join("_lines", "\n")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.element_at("_lines", i + 1)), "\n")
    )
    order = [F.col(f"_doc.{c}") if c != "text" else text.alias("text") for c in docs.columns if c != "lines_removed"]
    return named.join(gone, TEXT_KEY, "left").select(
        *order, F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).alias("lines_removed")
    )


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's text without the lines that occur earlier in the corpus."""
    return drop_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))
