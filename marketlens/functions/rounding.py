"""Exact, half-up rounded means.

``round(avg(x), d)`` rounds twice (once at the average's own scale, once to
``d`` places) and can be off by one unit in the last place.  Here the mean is
rounded once, from the exact decimal sum and the count, with integer division:
``floor((2 * |S| * 10^d + n) / (2 * n))`` in units of ``10^-d``.  The sum and
count are ordinary partial aggregates, so the plan keeps its map-side combine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _whole_quotient(numerator: Column, denominator: Column) -> Column:
    """Integer division of exact decimals; NULL where the result would not fit a BIGINT."""
    fits = numerator.cast("double") < denominator.cast("double") * F.lit(9.2e18)
    return F.when(fits, F.call_function("div", numerator, denominator))


def _half_up_mean(total: Column, n: Column, scale: int, places: int) -> Column:
    """``total / n`` half up to ``places`` as DOUBLE, for a ``total`` with ``scale`` fractional digits."""
    unit, step = 10 ** scale, 10 ** places
    scaled = (F.abs(total) * F.lit(unit)).cast("decimal(38,0)")
    whole = _whole_quotient((scaled * F.lit(2 * step) + n * F.lit(unit)).cast("decimal(38,0)"),
                            (n * F.lit(2 * unit)).cast("decimal(38,0)"))
    return F.when(n > 0, F.signum(total) * whole / F.lit(step)).cast("double")


def rounded_mean(column: str, scale: int, places: int) -> Column:
    """Mean of a decimal or integer column of ``scale`` fractional digits, half up to ``places``, as DOUBLE."""
    value = F.col(f"`{column}`").cast(f"decimal(28,{scale})")
    return _half_up_mean(F.sum(value), F.count(value), scale, places)


def half_up_quotient(numerator: Column, denominator: Column, places: int) -> Column:
    """``numerator / denominator`` rounded half up (away from zero) to ``places``, exactly.

    Both arguments must be exact integers (unscaled decimals or integer columns).
    The result is a DECIMAL(38, places); NULL when the denominator is 0 or
    the quotient times 10^places does not fit a BIGINT.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    step = 10 ** places
    twice = (F.abs(num) * F.lit(2 * step) + F.abs(den)).cast("decimal(38,0)")
    whole = _whole_quotient(twice, (F.abs(den) * F.lit(2)).cast("decimal(38,0)"))
    signed = (whole * F.signum(num).cast("int") * F.signum(den).cast("int")).cast("decimal(38,0)")
    scaled = signed * F.lit(1).cast(f"decimal(38,{places})") / F.lit(step) if places else signed
    return F.when(den != 0, scaled.cast(f"decimal(38,{places})"))


def unscaled(c: Column, scale: int) -> Column:
    """The integer ``c * 10^scale`` of a decimal with ``scale`` fractional digits."""
    return (c * F.lit(10 ** scale)).cast("decimal(38,0)")


def mean_parts(column: str, scale: int, alias: str) -> list[Column]:
    """The exact sum and count behind ``rounded_mean``, as two aggregates (mergeable, streamable)."""
    value = F.col(f"`{column}`").cast(f"decimal(28,{scale})")
    return [F.sum(value).alias(f"{alias}__sum"), F.count(value).alias(f"{alias}__n")]


def mean_from_parts(alias: str, scale: int, places: int) -> Column:
    """``rounded_mean`` finished from the columns ``mean_parts`` produced."""
    return _half_up_mean(F.col(f"`{alias}__sum`"), F.col(f"`{alias}__n`"), scale, places)
