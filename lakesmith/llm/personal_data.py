"""Find personal data in texts: by fixed forms, and by the contexts these occur in.

Email addresses, IP addresses, payment cards and phone numbers of the usual
forms are found by expression.  They are seeds for the rest: the words around
them are patterns, and every other word with a digit or an at sign is an
instance of the patterns around it; neighbouring groups of digits are one.  Patterns are scored by the instances they have and
instances by their patterns, in turns.  A pattern whose instances are nearly
all of one kind then marks its other instances as that kind, such as a phone
number written without its country code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.sources.tables import read_table
from lakesmith.workspace import shared_root

# Repetitions are possessive and begin where a run of their characters does, so
# that long texts take linear time.  \G allows a start right after a match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
BYTE = r"^0*(?:[0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$"
KINDS = ("email", "ip", "card", "phone")
# A group of digits, but for IP addresses, which are identifiers of their own.
_GROUP = r"\(?(?![0-9]++(?:\.[0-9]++){3})[0-9][0-9().-]*+"
#: Words and spaced numbers that may be identifiers, and the shortest of them.
INSTANCE = rf"(?<!\S)(?:\+?{_GROUP}(?: {_GROUP}(?![A-Za-z@]))*+\S*+|[^\s0-9@]*+[0-9@]\S*+)"
INSTANCE_LENGTH = 6

#: Long arrays are worked on in blocks of this length, so that texts with very many matches take about linear time.
BLOCK = 64

ROUNDS = 3
#: A pattern counts with this many different instances of its kind and this confidence.
SUPPORT = 5
CONFIDENCE = 0.8

_SPANS = "array<struct<start:bigint,place:int,end:bigint,kind:string>>"
_SEEDS = "array<struct<start:bigint,place:int,end:bigint,kind:string,value:bigint,patterns:array<string>>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _blocks(values: Column) -> Column:
    """Array ``values``, which is not empty, cut into blocks."""
    return F.transform(F.sequence(F.lit(1), F.size(values), F.lit(BLOCK)), lambda at: F.slice(values, at, F.lit(BLOCK)))


def _running_sums(values: Column) -> Column:
    """For each of ``values`` the sum up to and with it.

    Appending copies an array, so long ones are summed in blocks."""

    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0).cast("bigint"), lambda s, v: s + v)

    def running(part: Column, start: Column) -> Column:
        none = F.struct(F.array().cast("array<bigint>").alias("sums"), start.alias("now"))
        return F.aggregate(
            part,
            none,
            lambda s, v: F.struct(F.array_append(s["sums"], s["now"] + v).alias("sums"), (s["now"] + v).alias("now")),
            lambda s: s["sums"],
        )

    def in_blocks(parts: Column) -> Column:
        reached = running(F.transform(parts, total), F.lit(0).cast("bigint"))
        return F.flatten(F.zip_with(parts, reached, lambda part, end: running(part, end - total(part))))

    short = F.size(values) <= BLOCK
    return F.when(short, running(values, F.lit(0).cast("bigint"))).otherwise(_bound(_blocks(values), in_blocks))


def matches(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as (start, end, value, before, after).

    Positions are code points.  ``before`` and ``after`` are the texts up to the
    neighbouring matches; with the matches they make up the whole text, so that
    their lengths give the positions.
    """
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    lengths = F.zip_with(F.slice(gaps, F.lit(1), F.size(values)), values, lambda g, v: (F.length(g) + F.length(v)).cast("bigint"))
    ends = _bound(lengths, _running_sums)
    found = F.transform(
        F.arrays_zip(values.alias("value"), ends.alias("end"), F.slice(gaps, F.lit(1), F.size(values)).alias("before"), F.slice(gaps, F.lit(2), F.size(values)).alias("after")),
        lambda m: F.struct(
            (m["end"] - F.length(m["value"])).alias("start"), m["end"].alias("end"), m["value"].alias("value"), m["before"].alias("before"), m["after"].alias("after")
        ),
    )
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,value:string,before:string,after:string>>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """True if the digits of ``value``, every second from the right doubled, sum up to a multiple of ten."""
    digits = F.reverse(_digits(value))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _contexts(match: Column) -> Column:
    """The patterns around a match: the words next to it, without what is joined to it; none where another match is next."""
    before = F.substr(match["before"], F.greatest(F.length(match["before"]) - 60, F.lit(1)))
    after = F.substr(match["after"], F.lit(1), F.lit(60))
    return F.array(
        F.concat(F.lit("after "), F.lower(F.regexp_extract(before, r"(\S+)\s+\S*$", 1))),
        F.concat(F.lit("before "), F.lower(F.regexp_extract(after, r"^\S*\s+(\S+)", 1))),
    )


def usual_forms(text: Column) -> Column:
    """Spans of the fixed forms with their patterns, by start and then in the order of ``KINDS``."""
    kinds = (
        (EMAIL, lambda v: F.lit(True)),
        (IP, lambda v: F.forall(F.split(v, r"\."), lambda p: p.rlike(BYTE))),
        (CARD, passes_luhn),
        (PHONE, lambda v: F.length(_digits(v)).between(9, 15)),
    )
    return F.array_sort(F.concat(*[_spans_of(text, k, *kind) for k, kind in enumerate(kinds)]))


def _spans_of(text: Column, place: int, pattern: str, valid: Callable[[Column], Column]) -> Column:
    kept = F.filter(matches(text, pattern), lambda m: valid(m["value"]))
    kind = F.lit(KINDS[place]).alias("kind")
    return F.transform(
        kept,
        lambda m: F.struct(
            m["start"].alias("start"),
            F.lit(place).alias("place"),
            m["end"].alias("end"),
            kind,
            F.xxhash64(m["value"]).alias("value"),
            _contexts(m).alias("patterns"),
        ),
    ).cast(_SEEDS)


def _instances(text: Column, seeds: Column) -> Column:
    """The seeds, each as a whole, and other possible identifiers, with the patterns around them and the kind, if known."""

    def described(start: Column, end: Column, value: Column, kind: Column, patterns: Column) -> Column:
        return F.struct(
            start.alias("start"), end.alias("end"), value.alias("value"), kind.alias("kind"), patterns.alias("patterns")
        )

    def overlaps(a: Column, b: Column) -> Column:
        return (a["start"] < b["end"]) & (a["end"] > b["start"])

    def outside(blocks: Column) -> Column:
        """Long words that overlap no seed; only blocks of seeds around a word are searched."""
        return F.filter(
            matches(text, INSTANCE),
            lambda m: (F.length(m["value"]) >= INSTANCE_LENGTH)
            & ~F.exists(blocks, lambda b: overlaps(b, m) & F.exists(b["seeds"], lambda s: overlaps(s, m))),
        )

    ranges = F.transform(
        F.when(F.size(seeds) > 0, _blocks(seeds)).otherwise(F.array().cast(f"array<{_SEEDS}>")),
        lambda b: F.struct(b[0]["start"].alias("start"), F.array_max(F.transform(b, lambda s: s["end"])).alias("end"), b.alias("seeds")),
    )
    others = _bound(ranges, outside)
    unknown = F.lit(None).cast("string")
    return F.concat(
        F.transform(seeds, lambda s: described(s["start"], s["end"], s["value"], s["kind"], s["patterns"])),
        F.transform(others, lambda m: described(m["start"], m["end"], F.xxhash64(m["value"]), unknown, _contexts(m))),
    )


def telling_patterns(instances: DataFrame) -> DataFrame:
    """Patterns (pattern, kind) whose instances are nearly all of one kind.

    ``instances`` has value, kind (null if unknown) and patterns.  A pattern's
    confidence in a kind is the mean of its instances' scores; an instance of
    known kind scores 1 for it, others the confidence of their best pattern.
    """
    edges = (
        instances.select("value", "kind", F.explode("patterns").alias("pattern"))
        .where("length(pattern) > 7")
        .groupBy("pattern", "value")
        .agg(F.max("kind").alias("kind"))
        .checkpoint()
    )
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("size"))
    scores = edges.where("kind is not null").select("value", "kind", F.lit(1.0).alias("score")).distinct()
    seeds, sure = scores, None
    for _ in range(ROUNDS):
        sure = (
            edges.select("pattern", "value")
            .join(scores, "value")
            .groupBy("pattern", "kind")
            .agg(F.sum("score").alias("weight"))
            .join(sizes, "pattern")
            .where((F.col("weight") >= SUPPORT) & (F.col("weight") >= CONFIDENCE * F.col("size")))
            .select("pattern", "kind", (F.col("weight") / F.col("size")).alias("score"))
            .checkpoint()
        )
        found = edges.where("kind is null").select("pattern", "value").join(sure, "pattern").select("value", "kind", "score")
        scores = seeds.unionByName(found).groupBy("value", "kind").agg(F.max("score").alias("score"))
    return sure.select("pattern", "kind")


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): base and all spans of personal data.

    ``base`` holds the spans of the usual forms, ``spans`` these and the ones
    that contexts reveal, which never overlap a base span; both are arrays of
    (start, place, end, kind), start and end in code points, end exclusive, by
    start.  Null texts count as empty.  Rows that repeat id and text have the
    same spans.  Other columns are left out.
    """
    shared_root(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    key = ["unnamed", "id", "body"]
    scanned = (
        docs.select("doc_id", text.alias("text"))
        .select("doc_id", "text", usual_forms(F.col("text")).alias("seeds"))
        .select(
            "doc_id",
            F.col("doc_id").isNull().alias("unnamed"),
            F.coalesce("doc_id", F.lit(0)).alias("id"),
            F.xxhash64("text").alias("body"),
            F.transform("seeds", lambda s: F.struct(s["start"], s["place"], s["end"], s["kind"])).cast(_SPANS).alias("base"),
            _instances(F.col("text"), F.col("seeds")).alias("instances"),
        )
        .checkpoint()
    )
    instances = scanned.select(*key, F.inline("instances"))
    patterns = telling_patterns(instances.select("value", "kind", "patterns"))
    place = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int") - 1
    revealed = (
        instances.where("kind is null")
        .select(*key, "start", "end", F.explode("patterns").alias("pattern"))
        .join(patterns, "pattern")
        .groupBy(*key, "start", "end")
        .agg(F.min("kind").alias("kind"))
        .groupBy(*key)
        .agg(F.collect_list(F.struct("start", place.alias("place"), "end", "kind")).cast(_SPANS).alias("more"))
    )
    return scanned.join(revealed, key, "left").select(
        "doc_id", "base", F.array_sort(F.concat("base", F.coalesce("more", F.array().cast(_SPANS)))).alias("spans")
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data, and a checksum of the usual forms."""
    found = find_personal_data(read_table(spark, root, "documents"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
