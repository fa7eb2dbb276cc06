"""Expressions over feature flags.

Raw flags are 0/1 integers; cleaned flags are booleans where any non-zero value is true and
NULL stays NULL. Scores add flags as INT so that summing all 67 never overflows.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_boolean(flag: Column | str) -> Column:
    """Non-zero to true, 0 to false, NULL stays NULL."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return c.cast("boolean")


def to_tinyint(flag: Column | str) -> Column:
    """true to 1, false to 0, NULL stays NULL."""
    c = F.col(flag) if isinstance(flag, str) else flag
    return c.cast("tinyint")


def match_count(flags: Sequence[str]) -> Column:
    """How many of ``flags`` are true; NULL if any of them is NULL."""
    if not flags:
        return F.lit(0)
    return reduce(operator.add, [F.col(f).cast("int") for f in flags])


def any_flag(flags: Sequence[str]) -> Column:
    """True when at least one flag is true; one true beats NULLs, false and NULL give NULL."""
    if not flags:
        return F.lit(False)
    return reduce(operator.or_, [F.col(f) for f in flags])


def count_true(flags: Sequence[str]) -> Column:
    """How many of ``flags`` are true, NULL counted as not true."""
    if not flags:
        return F.lit(0)
    return reduce(operator.add, [F.coalesce(F.col(f).cast("int"), F.lit(0)) for f in flags])
