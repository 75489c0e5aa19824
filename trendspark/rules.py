"""Crossover rules and the standard parameters of the indicator jobs."""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

# The three standard EMA spans, in bars.
STANDARD_SPANS = (20, 50, 200)

# The standard window: ten years of 365 days before the as-of time.
LOOKBACK_DAYS = 3650

# The as-of time of the standard daily run.
DEFAULT_AS_OF = dt.datetime(2027, 1, 1)

# Left-closed 50-day histogram bins 0-49 ... 950-999, then an open bin 1000+.
STANDARD_EDGES = tuple(range(0, 1001, 50))


@dataclass(frozen=True)
class CrossRule:
    """``fast`` EMA crossing ``slow`` EMA in ``direction`` ('up' or 'down')."""

    code: int
    label: str
    fast: int
    slow: int
    direction: str
    flag: str

    @property
    def spread(self) -> str:
        return f"spread_{self.fast}_{self.slow}"


# The four standard crosses: code, label, fast span, slow span, direction, flag column.
STANDARD_RULES = (
    CrossRule(1, "BULLISH CROSS (20/50)", 20, 50, "up", "bullish_20_50"),
    CrossRule(2, "BEARISH CROSS (20/50)", 20, 50, "down", "bearish_20_50"),
    CrossRule(3, "GOLDEN CROSS (50/200)", 50, 200, "up", "golden_50_200"),
    CrossRule(4, "DEATH CROSS (50/200)", 50, 200, "down", "death_50_200"),
)


def column_name(label: str) -> str:
    """The words of a label in upper case, joined by '_'; brackets are not part of a word.

    'BULLISH CROSS (20/50)' gives 'BULLISH_CROSS_20_50'.
    """
    words = re.findall(r"[^\s/_-]+", label.translate({ord(bracket): None for bracket in "()"}))
    return "_".join(words).upper()


def rule_spans(rules) -> tuple[int, ...]:
    """Every span the rules need, ascending."""
    return tuple(sorted({r.fast for r in rules} | {r.slow for r in rules}))


def bin_labels(edges) -> list[str]:
    """Labels 'lo-hi' for each closed bin (hi = next edge - 1) and 'last+' for the open one."""
    edges = list(edges)
    return [f"{lo}-{hi - 1}" for lo, hi in zip(edges, edges[1:])] + [f"{edges[-1]}+"]
