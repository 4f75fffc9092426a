"""Judge URLs by many wildcard rules at once.

All rules are packed into one bit-parallel automaton (Shift-And): each rule
owns a run of bits, one per prefix of its pattern, spread over as many 64-bit
words as needed.  Reading one character of a URL moves the states of every
rule with a shift and a mask, and a whole batch of URLs is read together, one
character position at a time.

Patterns match the canonical URL, host in lower case followed by the path.
``*`` stands for any run of characters other than ``/``, ``**`` for any run,
``?`` for one character other than ``/``; everything else stands for itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakesmith.sources.tables import read_table

SLASH = ord("/")
#: URLs whose automaton states are held together.
BATCH = 8192


@dataclass(frozen=True)
class Rule:
    """``patterns`` that lead to ``verdict``; the longest ``name`` that fits wins,
    rules without a name apply only where no named rule fits, the first first."""

    patterns: tuple[str, ...]
    verdict: str
    name: str | None = None


def site_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """Covers ``host`` and all its subdomains where the path starts with ``path``."""
    return Rule((f"{host}{path}**", f"*.{host}{path}**"), verdict, f"{host}{path}")


# Sections of sites that the corpus takes or leaves.
SITE_RULES = (
    site_rule("allow", "org"),
    site_rule("block", "example.org", "/es/"),
    site_rule("block", "example.org", "/en/1"),
    site_rule("allow", "com", "/fr/"),
    site_rule("block", "com", "/de/"),
)
# Words in host names that give away link farms and shops; everything else is allowed.
SPAM_RULES = tuple(
    Rule((f"*{word}*", f"*{word}*/**"), "block")
    for word in ("spam", "cheap-", "-pills", "casino", "free-money", "click-here", "xxx")
)


class UrlAutomaton:
    """The packed masks of many patterns.

    Bit k of a pattern's run is set while the text read so far matches its
    first k symbols.  A star adds no symbol: it lets the state before it stay.
    """

    def __init__(self, patterns: list[str]):
        starts, ends, symbols, stay_any, stay_segment = [], [], [], [], []
        at = 0
        for pattern in patterns:
            starts.append(at)
            data, i = pattern.encode(), 0
            while i < len(data):
                if data[i : i + 2] == b"**":
                    stay_any.append(at)
                    i += 2
                elif data[i : i + 1] == b"*":
                    stay_segment.append(at)
                    i += 1
                else:
                    at += 1
                    symbols.append((at, data[i]))
                    i += 1
            ends.append(at)
            at += 1
        self.words = max(1, -(-at // 64))
        self.start = self._mask(starts)
        self.ends = np.array(ends, dtype=np.int64)
        self.enter = np.zeros((256, self.words), dtype=np.uint64)
        for bit, symbol in symbols:
            read = [c for c in range(256) if c != SLASH] if symbol == ord("?") else [symbol]
            self.enter[read, bit // 64] |= np.uint64(1 << (bit % 64))
        self.stay = np.tile(self._mask(stay_any + stay_segment), (256, 1))
        self.stay[SLASH] = self._mask(stay_any)

    def _mask(self, bits: list[int]) -> np.ndarray:
        mask = np.zeros(self.words, dtype=np.uint64)
        for bit in bits:
            mask[bit // 64] |= np.uint64(1 << (bit % 64))
        return mask

    def matches(self, texts: list[bytes]) -> np.ndarray:
        """Boolean matrix (text, pattern): the pattern matches the whole text."""
        order = np.argsort([-len(t) for t in texts], kind="stable")
        lengths = np.array([len(texts[i]) for i in order])
        state = np.tile(self.start, (len(texts), 1))
        data = np.frombuffer(b"".join(texts[i] for i in order), dtype=np.uint8)
        begins = np.cumsum(lengths) - lengths
        for position in range(int(lengths[0]) if len(texts) else 0):
            # longest first: the URLs still being read are the first ones
            active = int(np.searchsorted(-lengths, -position, side="left"))
            read = data[begins[:active] + position]
            now = state[:active]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:active] = (moved & self.enter[read]) | (now & self.stay[read])
        found = np.empty((len(texts), len(self.ends)), dtype=bool)
        found[order] = (state[:, self.ends // 64] >> (self.ends % 64).astype(np.uint64)) & np.uint64(1)
        return found


def judge(canonical: list[str], rules: tuple[Rule, ...], default: str) -> tuple[list[str | None], list[str]]:
    """The name of the deciding rule (None where no named rule fits) and the verdict."""
    ranked = sorted(rules, key=lambda r: -len(r.name or ""))
    automaton = UrlAutomaton([p for r in ranked for p in r.patterns])
    owner = [k for k, r in enumerate(ranked) for _ in r.patterns]
    names, verdicts = [], []
    for i in range(0, len(canonical), BATCH):
        found = automaton.matches([u.encode() for u in canonical[i : i + BATCH]])
        first = np.where(found.any(axis=1), found.argmax(axis=1), -1)
        names += [ranked[owner[k]].name if k >= 0 else None for k in first]
        verdicts += [ranked[owner[k]].verdict if k >= 0 else default for k in first]
    return names, verdicts


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, lower), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(
    pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES + SPAM_RULES, default: str = "allow"
) -> DataFrame:
    """Per page (page_id, url): host, path, deciding rule and verdict.

    ``rule`` is null where a rule without a name or the default decides.  A null
    url, or one without ``://``, has an empty host and path, which only the
    default judges.  Repeated rows are judged each; other columns are left out.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["host"].to_pylist(), batch["path"].to_pylist())
            names, judged = judge([h + p for h, p in pairs], rules, default)
            columns = [*batch.columns, pa.array(names, pa.string()), pa.array(judged, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "rule", "verdict"])

    types = {f.name: f.dataType.simpleString() for f in parts.schema} | {"rule": "string", "verdict": "string"}
    return parts.mapInArrow(verdicts, ", ".join(f"{n} {t}" for n, t in types.items()))


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page with its host, path and whether the corpus takes it."""
    return filter_urls(read_table(spark, root, "pages"))
