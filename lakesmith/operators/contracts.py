"""Data contracts: named checks evaluated in one scan.

A contract is an ordered list of row checks (a column, a check name and a
predicate that is true when the row fails) plus table checks.  All checks are
evaluated together, either as per-check counts, as one row per failing
(row, check) pair, or as a fail-fast verdict that names the first failing
check in declared order.  Only counts ever reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmith.functions.casts import stated_text, tolerant_cast


@dataclass(frozen=True)
class RowCheck:
    """A check on each row; ``fails`` is true when the row breaks it."""

    column: str
    name: str
    fails: Column
    failure_value: Column | None = None


@dataclass(frozen=True)
class TableCheck:
    """A check on the whole table; ``fails`` is an aggregate boolean."""

    name: str
    fails: Column
    column: str = "table"


@dataclass(frozen=True)
class Contract:
    """Ordered row checks followed by table checks."""

    row_checks: Sequence[RowCheck]
    table_checks: Sequence[TableCheck] = ()


class ContractViolation(Exception):
    """Raised when a contract check fails; carries the evidence."""

    def __init__(self, column: str, check: str, failing_rows: int):
        super().__init__(f"contract check {column}.{check} failed on {failing_rows} row(s)")
        self.column = column
        self.check = check
        self.failing_rows = failing_rows


class MissingColumns(Exception):
    """Raised when declared columns are absent from the input."""

    def __init__(self, columns: Sequence[str]):
        super().__init__(f"missing declared column(s): {', '.join(columns)}")
        self.columns = list(columns)


def coerce(df: DataFrame, declared: dict[str, str]) -> DataFrame:
    """Require the declared columns and convert those of another type with
    ``tolerant_cast``; extra columns pass through unchanged.  The former values of
    a converted column are kept as ``_raw_<name>``."""
    types = {f.name: f.dataType for f in df.schema.fields}
    other = converted(df, declared)
    raw = [F.col(c).alias(f"_raw_{c}") for c in other]
    cols = [tolerant_cast(F.col(c), types[c], other[c]).alias(c) if c in other else F.col(c) for c in df.columns]
    return df.select(*cols, *raw)


def converted(df: DataFrame, declared: dict[str, str]) -> dict[str, str]:
    """The declared columns that have another type in ``df``.  Raises
    ``MissingColumns`` for those that it lacks."""
    missing = [c for c in declared if c not in df.columns]
    if missing:
        raise MissingColumns(missing)
    types = dict(df.dtypes)
    return {c: t for c, t in declared.items() if types[c] != t}


def coercible(column: str, type_name: str) -> RowCheck:
    """Check that what a converted column stated survived the conversion to its type."""
    raw = F.col(f"_raw_{column}").cast("string")
    return RowCheck(column, f"dtype_{type_name}", stated_text(raw, type_name).isNotNull() & F.col(column).isNull(), raw)


def not_null(column: str) -> RowCheck:
    return RowCheck(column, "not_null", F.col(column).isNull())


def in_range(column: str, low, high) -> RowCheck:
    c = F.col(column)
    return RowCheck(column, "in_range", c.isNotNull() & ~c.between(low, high))


def at_least_zero(column: str) -> RowCheck:
    c = F.col(column)
    return RowCheck(column, "greater_or_equal_0", c.isNotNull() & (c < 0))


def not_empty() -> TableCheck:
    return TableCheck("not_empty", F.count(F.lit(1)) == 0)


def violation_counts(df: DataFrame, contract: Contract) -> DataFrame:
    """One row per check in declared order: column_name, check_name, failing_rows.

    Row checks count failing rows; a table check counts 1 when it fails.  All
    counts come from a single aggregate over ``df``.
    """
    aggs = [F.count_if(F.coalesce(ch.fails, F.lit(False))).alias(f"c{i}") for i, ch in enumerate(contract.row_checks)]
    n = len(contract.row_checks)
    aggs += [F.when(tc.fails, 1).otherwise(0).cast("long").alias(f"c{n + j}") for j, tc in enumerate(contract.table_checks)]
    names = [(ch.column, ch.name) for ch in contract.row_checks] + [(tc.column, tc.name) for tc in contract.table_checks]
    entries = [
        F.struct(
            F.lit(i).alias("check_order"),
            F.lit(col).alias("column_name"),
            F.lit(name).alias("check_name"),
            F.col(f"c{i}").cast("long").alias("failing_rows"),
        )
        for i, (col, name) in enumerate(names)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def first_failure(counts: DataFrame) -> DataFrame:
    """Fail-fast verdict from ``violation_counts``: one row with passed,
    column_name, check_name and failing_rows of the first failing check."""
    failing = F.col("failing_rows") > 0
    first = F.min_by(
        F.struct("column_name", "check_name", "failing_rows"),
        F.when(failing, F.col("check_order")),
    )
    return counts.agg(
        F.count_if(failing).alias("_n_failing"), first.alias("_first")
    ).select(
        (F.col("_n_failing") == 0).alias("passed"),
        F.when(F.col("_n_failing") > 0, F.col("_first.column_name")).alias("column_name"),
        F.when(F.col("_n_failing") > 0, F.col("_first.check_name")).alias("check_name"),
        F.when(F.col("_n_failing") > 0, F.col("_first.failing_rows")).otherwise(F.lit(0)).cast("long").alias("failing_rows"),
    )


def failure_cases(df: DataFrame, contract: Contract, keep: Sequence[str]) -> DataFrame:
    """One row per (input row, failed row check): the ``keep`` columns plus
    column_name, check_name and failure_case (the failing value as text)."""
    cases = [
        F.struct(
            F.coalesce(ch.fails, F.lit(False)).alias("failed"),
            F.lit(ch.column).alias("column_name"),
            F.lit(ch.name).alias("check_name"),
            (ch.failure_value if ch.failure_value is not None else F.col(ch.column).cast("string")).alias("failure_case"),
        )
        for ch in contract.row_checks
    ]
    return df.select(
        *keep, F.explode(F.filter(F.array(*cases), lambda c: c["failed"])).alias("_case")
    ).select(*keep, "_case.column_name", "_case.check_name", "_case.failure_case")


def failed_checks(contract: Contract, name=lambda check: f"{check.column} {check.name}") -> Column:
    """The names of the row checks that a row breaks, in declared order."""
    names = [F.when(F.coalesce(ch.fails, F.lit(False)), F.lit(name(ch))) for ch in contract.row_checks]
    return F.array_compact(F.array(*names))


def raise_on_first_failure(verdict_row) -> None:
    """Raise ``ContractViolation`` for a collected ``first_failure`` row."""
    if not verdict_row["passed"]:
        raise ContractViolation(verdict_row["column_name"], verdict_row["check_name"], verdict_row["failing_rows"])
