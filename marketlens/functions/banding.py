"""Labels and ordinal scores from a band specification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.specs import BandSpec


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band_label(c: str | Column, spec: BandSpec) -> Column:
    """The label of the highest band whose lower bound ``c`` reaches; NULL gets the lowest."""
    column = _col(c)
    expr = None
    for bound, label in spec.bands:
        cond = column >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(spec.lowest)


def band_score(c: str | Column, spec: BandSpec) -> Column:
    """The band's ordinal: top band highest, lowest band (and NULL) 1."""
    column = _col(c)
    expr = None
    for bound, label in spec.bands:
        cond = column >= F.lit(bound)
        score = F.lit(spec.score_of(label))
        expr = F.when(cond, score) if expr is None else expr.when(cond, score)
    return expr.otherwise(F.lit(1))
