"""Season/episode codes such as ``S07E04``.

A code is valid when it starts, case-sensitively and without trimming, with ``S``, ASCII
digits, ``E``, ASCII digits, and both numbers fit a 32-bit signed integer. Anything after the
second digit group is ignored, so ``S07E04b`` and ``S07E04 (rerun)`` parse as season 7,
episode 4. All functions here are native Column expressions (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading season/episode digit groups; [0-9] keeps the match to ASCII digits.
CODE_PATTERN = r"^S([0-9]+)E([0-9]+)"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def matches_pattern(code: Column | str) -> Column:
    """True when the code starts with the season/episode pattern (numbers may be too big)."""
    return _as_col(code).rlike(CODE_PATTERN)


def season_number(code: Column | str) -> Column:
    """Season as INT, leading zeros dropped; NULL when the code is NULL or invalid."""
    c = _as_col(code)
    return F.when(matches_pattern(c), F.regexp_extract(c, CODE_PATTERN, 1).try_cast("int"))


def episode_number(code: Column | str) -> Column:
    """Episode as INT, leading zeros dropped; NULL when the code is NULL or invalid."""
    c = _as_col(code)
    return F.when(matches_pattern(c), F.regexp_extract(c, CODE_PATTERN, 2).try_cast("int"))


def is_valid(code: Column | str) -> Column:
    """True for a parseable code, false otherwise (never NULL)."""
    c = _as_col(code)
    return F.coalesce(season_number(c).isNotNull() & episode_number(c).isNotNull(), F.lit(False))


def season_digits(code: Column | str) -> Column:
    """The season digit group as text, leading zeros kept; NULL for an invalid code."""
    c = _as_col(code)
    return F.when(is_valid(c), F.regexp_extract(c, CODE_PATTERN, 1))


def episode_digits(code: Column | str) -> Column:
    """The episode digit group as text, leading zeros kept; NULL for an invalid code."""
    c = _as_col(code)
    return F.when(is_valid(c), F.regexp_extract(c, CODE_PATTERN, 2))


def invalid_reason(code: Column | str) -> Column:
    """Why a code is rejected: ``missing``, ``out_of_range`` or ``no_match``; NULL if valid."""
    c = _as_col(code)
    return (
        F.when(c.isNull(), F.lit("missing"))
        .when(~matches_pattern(c), F.lit("no_match"))
        .when(~is_valid(c), F.lit("out_of_range"))
    )


def format_code(season: Column | str, episode: Column | str) -> Column:
    """Format numbers back into a code, ``S%02dE%02d``."""
    return F.format_string("S%02dE%02d", _as_col(season), _as_col(episode))
