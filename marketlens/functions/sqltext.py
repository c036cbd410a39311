"""DuckDB SQL fragments shared by the reference SQL of several queries."""

from __future__ import annotations


def duck_rounded_mean(column: str, scale: int, places: int) -> str:
    """Exact mean of a column with ``scale`` fractional digits, half up to ``places``, as DOUBLE."""
    unit = 10 ** scale
    step = 10 ** places
    unscaled = f"CAST({column} * {unit} AS HUGEINT)"
    total = f"sum({unscaled})"
    n = f"CAST(count({column}) AS HUGEINT)"
    return (f"(CASE WHEN count({column}) = 0 THEN NULL ELSE "
            f"sign({total}) * CAST((2 * abs({total}) * {step} + {n} * {unit}) // (2 * {n} * {unit}) AS DOUBLE)"
            f" / {step} END)")
