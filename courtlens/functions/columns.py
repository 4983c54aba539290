"""Column expressions shared by the jobs.

All of these are native Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Free-throw weight in adjusted usage: (2PA + 3PA + TOV + 0.44 * FTA) / sqrt(POSS).
FT_WEIGHT = 0.44
# Counted possessions a defender needs before their scores are ranked.
MIN_POSSESSIONS = 100
# Upper inch limits of the first three opponent height bands; the fourth band
# holds everyone taller.
BAND_LIMITS = (75, 78, 81)
# Epsilon added inside the logarithm of the versatility entropy.
ENTROPY_EPS = 0.0001
# Decimal places scores are rounded to before they are ranked.
SCORE_DECIMALS = 9

_UNSIGNED_INT = r"^[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_to_seconds(text: Column | str) -> Column:
    """Convert an ``M:SS`` clock to seconds.

    Minutes are unbounded (``125:07`` is 7507) and a third field is ignored
    (``1:02:03`` is 62).  Anything whose first two ``:`` fields are not
    unsigned decimal integers (``12``, ``-``, null) gives null.
    """
    parts = F.split(_col(text), ":")
    minutes = F.try_element_at(parts, F.lit(1))
    seconds = F.try_element_at(parts, F.lit(2))
    ok = minutes.rlike(_UNSIGNED_INT) & seconds.rlike(_UNSIGNED_INT)
    value = F.try_add(
        F.try_multiply(minutes.try_cast("int"), F.lit(60)), seconds.try_cast("int")
    )
    return F.when(ok, value)


def height_to_inches(text: Column | str) -> Column:
    """Convert ``feet-inches`` text to inches: ``6-7`` is 79; ``6`` is null."""
    parts = F.split(_col(text), "-")
    feet = F.try_element_at(parts, F.lit(1)).try_cast("int")
    inches = F.try_element_at(parts, F.lit(2)).try_cast("int")
    return F.try_add(F.try_multiply(feet, F.lit(12)), inches)


def slug_from_href(href: Column | str) -> Column:
    """Second-to-last ``/`` segment of a link: ``/stats/player/7/`` gives ``7``."""
    return F.try_element_at(F.split(_col(href), "/"), F.lit(-2))


def strict_int(text: Column | str) -> Column:
    """Parse a whole number; ``25.0``, blanks and junk give null."""
    return _col(text).try_cast("int")


def adjusted_usage(
    fg2a: Column, fg3a: Column, tov: Column, fta: Column, poss: Column,
    ft_weight: float = FT_WEIGHT,
) -> Column:
    """``(2PA + 3PA + TOV + ft_weight * FTA) / sqrt(POSS)``, null when POSS is 0."""
    events = (fg2a + fg3a + tov).cast("double") + F.lit(ft_weight) * fta.cast("double")
    return F.try_divide(events, F.sqrt(poss.cast("double")))


def height_band(height_in: Column | str, limits=BAND_LIMITS) -> Column:
    """Band name of an opponent height; the bands are disjoint.

    ``lte75`` up to 75 in, ``lte78`` 76 to 78, ``lte81`` 79 to 81, ``gte82``
    82 and over; a null height is in no band.
    """
    h = _col(height_in)
    a, b, c = limits
    return (
        F.when(h <= a, F.lit("lte75"))
        .when(h <= b, F.lit("lte78"))
        .when(h <= c, F.lit("lte81"))
        .when(h > c, F.lit("gte82"))
    )


def min_sample_mask(score: Column, poss: Column, minimum: float = MIN_POSSESSIONS) -> Column:
    """Blank a score when counted possessions are below ``minimum``; exactly the minimum qualifies."""
    return F.when(poss >= F.lit(minimum), score)


def entropy(freqs: list[Column], eps: float = ENTROPY_EPS) -> Column:
    """``-sum(f * ln(f + eps))``: natural log, not normalised, never clamped."""
    total = None
    for f in freqs:
        term = f * F.log(f + F.lit(eps))
        total = term if total is None else total + term
    return -total


def tenths(poss: Column | str) -> Column:
    """A one-decimal possession count as an exact whole number of tenths.

    Sums of tenths are exact ``long`` sums, which stay in generated code;
    decimal sums of that width would fall back to arbitrary-precision objects.
    """
    return (_col(poss) * F.lit(10).cast("decimal(2,0)")).cast("bigint")


def from_tenths(total: Column | str) -> Column:
    """A sum of tenths as a double: the same value as casting the decimal sum."""
    return _col(total).cast("double") / F.lit(10.0)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Double division that yields null instead of failing on a zero divisor."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def season_start_year(season: Column | str) -> Column:
    """First year of a ``YYYY-yy`` season label."""
    return F.substring(_col(season), 1, 4).try_cast("int")
