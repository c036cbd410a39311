"""Checks of every landed delivery against the deliveries before it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import specs
from marketlens.operators.cleaning import LANDED_KEY, PARSED_LISTINGS_SQL, parse_measures, rename_columns
from marketlens.operators.ordered import with_running_total

COLUMNS = tuple(specs.RENAMES.get(c, c) for c in specs.LISTING_COLUMNS)


def _exceeds(x: Column, n: Column, nulls: Column, before: Column) -> Column:
    """Whether ``x`` of ``n`` is more than three standard errors above ``nulls`` of ``before``, exactly.

    With excess = x * before - nulls * n and present = before - nulls, that is excess^2 > 9 * n * nulls * present.
    The square may have more digits than a decimal holds, so excess / present is compared with
    9 * n * nulls / excess: whole parts first, then remainders.
    """
    present = before - nulls
    excess, bar = (x * before - nulls * n).cast("decimal(25,0)"), (nulls * n * 9).cast("decimal(26,0)")
    one, two = F.call_function("div", excess, present), F.call_function("div", bar, excess)
    rests = (excess % present).cast("decimal(13,0)") * excess > (bar % excess).cast("decimal(25,0)") * present.cast("decimal(13,0)")
    # excess / present is at most n, so a larger quotient on the other side needs no division.
    near = bar < (excess * (n + 1).cast("decimal(13,0)")).cast("decimal(38,0)")
    return F.when((before > 0) & (present > 0) & (excess > 0) & near, (one > two) | ((one == two) & rests)).otherwise(False)


def delivery_quality(raw: DataFrame) -> DataFrame:
    """Missing or unreadable values per delivery and listing column, and whether they call for an alert.

    A column alerts when its share of NULLs exceeds that of all earlier
    deliveries by more than three standard errors.  The comparison is made with
    whole numbers, so it is exact.  Records landed twice count once; only NULL
    flags are shuffled, never the text.
    """
    typed = parse_measures(rename_columns(raw))
    flags = typed.select(*LANDED_KEY, "landed_at", *[F.col(c).isNull().alias(c) for c in COLUMNS]).dropDuplicates(list(LANDED_KEY))
    wide = flags.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows"), F.max("landed_at").alias("landed_at"),
                                            *[F.count_if(c).alias(f"null_rows__{c}") for c in COLUMNS])
    names = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"null_rows__{c}").alias("null_rows")) for c in COLUMNS]))
    counts = wide.select("delivery_id", "landed_at", "rows", names.alias("_c")).select("delivery_id", "landed_at", "rows", "_c.*")
    order = [F.col("landed_at"), F.col("delivery_id")]
    totals = with_running_total(counts, "column_name", order, "rows").withColumnRenamed("_upto", "_rows").drop("_total")
    totals = with_running_total(totals, "column_name", order, "null_rows")
    n, x = (F.col(c).cast("decimal(12,0)") for c in ("rows", "null_rows"))
    before, nulls = (F.col("_rows") - F.col("rows")).cast("decimal(12,0)"), (F.col("_upto") - F.col("null_rows")).cast("decimal(12,0)")
    alert = _exceeds(x, n, nulls, before)
    return totals.select("delivery_id", "column_name", "rows", "null_rows",
                         F.try_divide(nulls.cast("double"), before.cast("double")).alias("prior_share"), alert.alias("alert"))


def _delivery_quality_sql() -> str:
    source = {specs.RENAMES.get(c, c): c for c in specs.LISTING_COLUMNS}
    per_column = "\nUNION ALL\n".join(
        f"SELECT delivery_id, '{name}' AS column_name, max(landed_at) AS landed_at, count(*) AS n, count(*) - count({c}) AS x "
        f"FROM records GROUP BY delivery_id" for name, c in source.items())
    return f"""
WITH records AS (SELECT DISTINCT ON (delivery_id, line_no) * FROM ({PARSED_LISTINGS_SQL})),
counts AS ({per_column}),
earlier AS (SELECT *, sum(n) OVER w AS m, sum(x) OVER w AS a FROM counts
            WINDOW w AS (PARTITION BY column_name ORDER BY landed_at, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT delivery_id, column_name, n AS rows, x AS null_rows, CAST(a AS DOUBLE) / CAST(m AS DOUBLE) AS prior_share,
       coalesce(x * m > a * n AND (x * m - a * n) * (x * m - a * n) > 9 * a * (m - a) * n, false) AS alert
FROM earlier
"""


# DuckDB SQL for the delivery quality table over view listing_rows.
DELIVERY_QUALITY_SQL = _delivery_quality_sql()
