"""Audited cleaning: ordered discard rules, ledger, summary and quality gate.

Rules run in a fixed order and each sees only rows that no earlier rule took,
so every discarded row is charged to exactly one reason.  Instead of counting
around every rule (one Spark job each), rows are tagged with their first
failing rule in one pass, and ledger, summary and gate are aggregates of the
tags.

Repeated deliveries of one record (same snapshot and position) are collapsed
first into one record with a multiplicity; the first delivery of the
first-arrived record of a key survives the duplicate rule and the others are
duplicates.  The first arrival per key comes from a map-side-combined
aggregate, so neither a hot key nor a heavily repeated record lands whole in
one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.functions.numeric import percent_half_up

DEFAULT_LIMIT_PCT = 30.0
APPROVED = "APROVADO"
REJECTED = "REPROVADO"


@dataclass(frozen=True)
class DiscardRule:
    """A cleaning rule: rows where ``drops`` is true are discarded for ``reason``."""

    reason: str
    drops: Column


class QualityGateFailed(Exception):
    """Raised before any write when the discard rate is above the limit."""

    def __init__(self, pct: float | None, limit: float):
        super().__init__(f"discard rate {pct}% is above the {limit}% limit")
        self.pct = pct
        self.limit = limit


def tag_records(
    df: DataFrame,
    key: str,
    record: Sequence[str],
    arrival: Sequence[str],
    duplicate_reason: str,
    rules: Sequence[DiscardRule],
) -> DataFrame:
    """Collapse repeated deliveries and tag each record.

    ``record`` identifies a delivery (repeats of it are identical rows) and
    ``arrival`` orders deliveries.  Returns one row per record with all input
    columns plus ``copies`` (its multiplicity), ``is_first`` (first arrival of
    its key) and ``motivo``: the reason charged to its first copy (NULL when
    kept).  Other copies of the first record, and all copies of later records,
    are duplicates.
    """
    # copies are equal in every column, so grouping by all of them keeps the
    # groups of ``record`` and lets a hash aggregate combine them map-side
    records = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    # Copies share their arrival, so the first arrival per key comes straight
    # from the input rows, combined on the map side.
    firsts = df.groupBy(key).agg(F.min(F.struct(*arrival)).alias("_first"))
    joined = records.join(
        firsts.withColumnRenamed(key, "_key"), records[key].eqNullSafe(F.col("_key"))
    ).drop("_key")
    is_first = F.struct(*arrival) == F.col("_first")
    tag = F.lit(None).cast("string")
    for rule in reversed(rules):
        tag = F.when(F.coalesce(rule.drops, F.lit(False)), F.lit(rule.reason)).otherwise(tag)
    return joined.withColumn("is_first", is_first).drop("_first").withColumn(
        "motivo", F.when(F.col("is_first"), tag).otherwise(F.lit(duplicate_reason))
    )


EXPANSION_CHUNK = 4096


def expand_tags(
    tagged: DataFrame, duplicate_reason: str, columns: Sequence[str], chunk: int = EXPANSION_CHUNK
) -> DataFrame:
    """One row per input row from ``tag_records``: the record's tag for its
    first copy and the duplicate reason for the other copies.

    Extra copies are rebuilt in chunks of at most ``chunk`` rows, and the
    chunks of one record are shuffled to different tasks, so a record
    delivered a huge number of times neither becomes one giant array nor
    lands whole in one task.
    """
    firsts = tagged.select(*columns, "motivo")
    extra = (F.col("copies") - 1).cast("long")
    chunks = tagged.where(F.col("copies") > 1).select(
        *columns,
        extra.alias("_extra"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((extra - 1) / chunk).cast("long"))).alias("_chunk"),
    )
    spread = chunks.repartition(*[F.col(c) for c in columns], F.col("_chunk"))
    size = F.least(F.lit(chunk).cast("long"), F.col("_extra") - F.col("_chunk") * chunk).cast("int")
    duplicates = spread.select(*columns, F.explode(F.array_repeat(F.lit(duplicate_reason), size)).alias("motivo"))
    return firsts.unionByName(duplicates)


def reason_table(tagged: DataFrame, group: Sequence[str], duplicate_reason: str, reasons: dict[str, str]) -> DataFrame:
    """Per group counts of every reason, weighing records by their copies.

    Returns ``group`` columns, ``total``, one column per entry of ``reasons``
    (output name to reason) and ``mantidos`` (rows kept).
    """
    copies = F.col("copies")
    tag = F.col("motivo")
    aggs = [F.sum(copies).cast("long").alias("total")]
    for name, reason in reasons.items():
        if reason == duplicate_reason:
            n = F.when(tag == reason, copies).otherwise(F.when(F.col("is_first"), copies - 1).otherwise(0))
        else:
            n = F.when(tag == reason, 1).otherwise(0)
        aggs.append(F.sum(n).cast("long").alias(name))
    aggs.append(F.sum(F.when(tag.isNull(), 1).otherwise(0)).cast("long").alias("mantidos"))
    return tagged.groupBy(*group).agg(*aggs)


def discard_ledger(tagged: DataFrame, duplicate_reason: str, rules: Sequence[DiscardRule]) -> DataFrame:
    """Rows and share of the input discarded per reason, in rule order.

    Reasons that discard nothing are left out; the share is the count times
    100 over all input rows, rounded half up to two decimals.
    """
    reasons = [duplicate_reason] + [r.reason for r in rules]
    names = {f"r{i}": reason for i, reason in enumerate(reasons)}
    totals = reason_table(tagged, [], duplicate_reason, names)
    entries = [
        F.struct(
            F.lit(i).alias("_order"),
            F.lit(reason).alias("motivo"),
            F.col(name).alias("registros_descartados"),
            F.col("total").alias("_total"),
        )
        for i, (name, reason) in enumerate(names.items())
    ]
    return (
        totals.select(F.inline(F.array(*entries)))
        .where(F.col("registros_descartados") > 0)
        .select(
            "_order",
            "motivo",
            "registros_descartados",
            percent_half_up(F.col("registros_descartados"), F.col("_total")).alias("percentual"),
        )
    )


def quality_summary(tagged: DataFrame) -> DataFrame:
    """One row: total_inicial, total_final, total_descartado and pct_descartado."""
    copies = F.col("copies")
    return tagged.agg(
        F.coalesce(F.sum(copies), F.lit(0)).cast("long").alias("total_inicial"),
        F.count_if(F.col("motivo").isNull()).cast("long").alias("total_final"),
    ).select(
        "total_inicial",
        "total_final",
        (F.col("total_inicial") - F.col("total_final")).alias("total_descartado"),
        percent_half_up(F.col("total_inicial") - F.col("total_final"), F.col("total_inicial")).alias("pct_descartado"),
    )


def gate_verdict(summary: DataFrame, limit_pct: float = DEFAULT_LIMIT_PCT) -> DataFrame:
    """One row: pct_descartado, limite_pct and veredicto.

    The rounded rate passes when it is at most the limit (exactly 30.00 passes);
    a missing rate fails.
    """
    pct = F.col("pct_descartado")
    return summary.select(
        pct,
        F.lit(float(limit_pct)).alias("limite_pct"),
        F.when(pct.isNotNull() & (pct <= F.lit(float(limit_pct))), F.lit(APPROVED))
        .otherwise(F.lit(REJECTED))
        .alias("veredicto"),
    )


def enforce_gate(verdict_row) -> None:
    """Raise ``QualityGateFailed`` for a collected ``gate_verdict`` row."""
    if verdict_row["veredicto"] != APPROVED:
        raise QualityGateFailed(verdict_row["pct_descartado"], verdict_row["limite_pct"])


def audit_rows(
    tagged: DataFrame,
    duplicate_reason: str,
    rules: Sequence[DiscardRule],
    run_at: Column,
    limit_pct: float = DEFAULT_LIMIT_PCT,
) -> DataFrame:
    """Audit rows of one run: totals, rate, limit and verdict repeated on one
    row per ledger reason, or on a single row with NULL ledger columns when
    nothing was discarded.  Built from one aggregate, with no join."""
    reasons = [duplicate_reason] + [r.reason for r in rules]
    names = {f"r{i}": reason for i, reason in enumerate(reasons)}
    totals = reason_table(tagged, [], duplicate_reason, names)
    entries = F.array(
        *[
            F.struct(
                F.lit(reason).alias("motivo"),
                F.col(name).alias("registros_descartados"),
                percent_half_up(F.col(name), F.col("total")).alias("percentual"),
            )
            for name, reason in names.items()
        ]
    )
    pct = percent_half_up(F.col("total") - F.col("mantidos"), F.col("total"))
    return totals.select(
        run_at.alias("run_at"),
        F.col("total").alias("total_inicial"),
        F.col("mantidos").alias("total_final"),
        (F.col("total") - F.col("mantidos")).alias("total_descartado"),
        pct.alias("pct_descartado"),
        F.lit(float(limit_pct)).alias("limite_pct"),
        F.when(pct.isNotNull() & (pct <= F.lit(float(limit_pct))), F.lit(APPROVED)).otherwise(F.lit(REJECTED)).alias("veredicto"),
        F.explode_outer(F.filter(entries, lambda e: e["registros_descartados"] > 0)).alias("_e"),
    ).select("*", "_e.motivo", "_e.registros_descartados", "_e.percentual").drop("_e")
