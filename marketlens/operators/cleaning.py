"""Raw listing rows to typed, enriched, complete silver listings.

Every step is a projection or a filter, so building silver never shuffles: on a
cluster each input split becomes silver independently, and the whole chain runs
inside one whole-stage-codegen stage.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens import specs
from marketlens.functions.banding import band_label, band_score
from marketlens.functions.parsing import lenient_decimal, parse_decimal_text, parse_int_text

LANDED_KEY = ("delivery_id", "line_no")


def rename_columns(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns in place (exact case), keeping order, types and values; absent names are ignored."""
    renames = dict(specs.RENAMES if renames is None else renames)
    return df.select([F.col(f"`{c}`").alias(renames.get(c, c)) for c in df.columns])


def parsed_measures(df: DataFrame) -> dict[str, Column]:
    """The five measure columns parsed from their text, for those present in ``df``."""
    out: dict[str, Column] = {}
    for c in specs.DECIMAL_MEASURES:
        if c in df.columns:
            out[c] = parse_decimal_text(c, specs.PRICE_TYPE)
    for c in specs.INTEGER_MEASURES:
        if c in df.columns:
            out[c] = parse_int_text(c, specs.COUNT_TYPE)
    for c in specs.LENIENT_MEASURES:
        if c in df.columns:
            out[c] = lenient_decimal(c, specs.RATING_TYPE)
    return out


def parse_measures(df: DataFrame) -> DataFrame:
    """Replace the measure text columns by their parsed values, in place.

    The values pass through a one-element generator rather than a projection.  To the optimizer they
    are then plain columns: filters on them are not rewritten into filters on the long parse
    expressions, from which constraint inference would derive exponentially many more.
    """
    parsed = parsed_measures(df)
    if not parsed:
        return df
    one = F.array(F.struct(*[c.alias(f"_parsed_{name}") for name, c in parsed.items()]))
    wide = df.select("*", F.inline(one))
    return wide.select(*[F.col(f"_parsed_{c}").alias(c) if c in parsed else F.col(f"`{c}`") for c in df.columns])


def price_difference(actual: str | Column = "actual_price",
                     discounted: str | Column = "discounted_price") -> Column:
    """List price minus selling price, exact; negative when a listing sells above list."""
    a = F.col(actual) if isinstance(actual, str) else actual
    d = F.col(discounted) if isinstance(discounted, str) else discounted
    return (a - d).cast(specs.PRICE_DIFFERENCE_TYPE)


def add_derived_columns(df: DataFrame) -> DataFrame:
    """Append price_difference and the three band labels."""
    return df.withColumns({
        "price_difference": price_difference(),
        "rating_bucket": band_label("rating", specs.RATING_BANDS),
        "rating_strength": band_label("rating_count", specs.STRENGTH_BANDS),
        "discount_bucket": band_label("discount_percentage", specs.DISCOUNT_BANDS),
    })


def add_scores(df: DataFrame) -> DataFrame:
    """Append the ordinal scores of the rating-count and rating bands."""
    return df.withColumns({
        "rating_strength_score": band_score("rating_count", specs.STRENGTH_BANDS),
        "rating_bucket_score": band_score("rating", specs.RATING_BANDS),
    })


def drop_incomplete_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any of ``columns`` (default: all); repeats are kept."""
    subset = list(df.columns if columns is None else columns)
    return df.dropna(how="any", subset=subset)


def silver_listings(raw: DataFrame, complete_columns: Iterable[str] | None = None) -> DataFrame:
    """Landed listing rows to silver: rename, parse, derive, drop incomplete rows.

    ``complete_columns`` names the columns whose NULLs drop a row; by default
    every column does.  Bookkeeping columns such as a corrupt-record flag should
    be left out of it.  The drop runs before the labels are derived (labels are
    never NULL, and price_difference is NULL exactly when a price is).
    """
    typed = parse_measures(rename_columns(raw))
    subset = list(typed.columns if complete_columns is None else complete_columns)
    before = [c for c in subset if c in typed.columns]
    if "price_difference" in subset:
        before += [c for c in ("actual_price", "discounted_price") if c not in before]
    return add_derived_columns(drop_incomplete_rows(typed, before))


def distinct_landed(df: DataFrame) -> DataFrame:
    """One row per landed record (delivery_id, line_no); copies of a record are identical.

    Project before calling this so the shuffle carries only the needed columns.
    """
    return df.dropDuplicates(list(LANDED_KEY))


def landed_measures(raw: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Per-record derived values keyed by (delivery_id, line_no), one row per record."""
    keyed = raw.select(*LANDED_KEY, *[c.alias(name) for name, c in columns.items()])
    return keyed.distinct()


def _duck_numeric(column: str) -> str:
    stripped = f"regexp_replace({column}, '[^0-9.]', '', 'g')"
    return f"CASE WHEN regexp_full_match({stripped}, '[0-9]+(\\.[0-9]+)?') THEN {stripped} END"


def _duck_decimal(column: str, data_type: str) -> str:
    return f"TRY_CAST({_duck_numeric(column)} AS {data_type})"


def _duck_int(column: str) -> str:
    return f"TRY_CAST(regexp_extract({_duck_numeric(column)}, '^[0-9]+') AS INTEGER)"


def _duck_lenient(column: str, data_type: str) -> str:
    trimmed = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({trimmed}, '[+-]?0+(\\.0+)?([eE][+-]?[0-9]+)?') THEN CAST(0 AS {data_type}) "
            f"ELSE TRY_CAST(CASE WHEN regexp_full_match({trimmed}, "
            f"'[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN {trimmed} END AS {data_type}) END")


def _duck_label(column: str, spec: specs.BandSpec) -> str:
    whens = " ".join(f"WHEN {column} >= {bound} THEN '{label}'" for bound, label in spec.bands)
    return f"CASE {whens} ELSE '{spec.lowest}' END"


def _duck_score(column: str, spec: specs.BandSpec) -> str:
    whens = " ".join(f"WHEN {column} >= {bound} THEN {spec.score_of(label)}" for bound, label in spec.bands)
    return f"CAST(CASE {whens} ELSE 1 END AS INTEGER)"


# DuckDB SQL for the parsed listing rows (all columns kept, measures typed), over view listing_rows.
PARSED_LISTINGS_SQL = f"""
SELECT product_id, product_name, category,
       {_duck_decimal('discounted_price', 'DECIMAL(18,2)')} AS discounted_price,
       {_duck_decimal('actual_price', 'DECIMAL(18,2)')} AS actual_price,
       {_duck_int('discount_percentage')} AS discount_percentage,
       {_duck_lenient('rating', 'DECIMAL(9,6)')} AS rating,
       {_duck_int('rating_count')} AS rating_count,
       about_product, user_id, user_name, review_id, review_title, review_content,
       img_link, product_link, delivery_id, line_no, captured_at, landed_at
FROM listing_rows
"""

_ALL_SILVER = ("product_id, product_title, category, discounted_price, actual_price, discount_percentage, "
               "rating, rating_count, about_product, user_id, user_name, review_id, review_title, "
               "review_content, img_link, product_link, delivery_id, line_no, captured_at, landed_at, "
               "price_difference, rating_bucket, rating_strength, discount_bucket")

# DuckDB SQL for silver listings over view listing_rows.
SILVER_LISTINGS_SQL = f"""
SELECT * FROM (
  SELECT product_id, product_name AS product_title, category, discounted_price, actual_price,
         discount_percentage, rating, rating_count, about_product, user_id, user_name, review_id,
         review_title, review_content, img_link, product_link, delivery_id, line_no, captured_at,
         landed_at,
         CAST(actual_price - discounted_price AS DECIMAL(19,2)) AS price_difference,
         {_duck_label('rating', specs.RATING_BANDS)} AS rating_bucket,
         {_duck_label('rating_count', specs.STRENGTH_BANDS)} AS rating_strength,
         {_duck_label('discount_percentage', specs.DISCOUNT_BANDS)} AS discount_bucket
  FROM ({PARSED_LISTINGS_SQL}) parsed
) enriched
WHERE {' AND '.join(f'{c.strip()} IS NOT NULL' for c in _ALL_SILVER.split(','))}
"""


def with_silver(select_sql: str) -> str:
    """Prefix DuckDB SQL with a ``silver`` CTE built from view listing_rows."""
    return f"WITH silver AS ({SILVER_LISTINGS_SQL})\n{select_sql}"


def with_distinct_silver(select_sql: str) -> str:
    """As ``with_silver``, with one row per landed record (delivery_id, line_no)."""
    return (f"WITH silver_all AS ({SILVER_LISTINGS_SQL}),\n"
            f"silver AS (SELECT DISTINCT * FROM silver_all)\n{select_sql}")


PARSE_NUMERIC_TEXT_SQL = f"""
SELECT DISTINCT delivery_id, line_no,
       {_duck_decimal('discounted_price', 'DECIMAL(18,2)')} AS discounted_price,
       {_duck_decimal('actual_price', 'DECIMAL(18,2)')} AS actual_price,
       {_duck_int('discount_percentage')} AS discount_percentage,
       {_duck_int('rating_count')} AS rating_count
FROM listing_rows
"""

LENIENT_CAST_SQL = f"""
SELECT DISTINCT delivery_id, line_no, {_duck_lenient('rating', 'DECIMAL(9,6)')} AS rating FROM listing_rows
"""

PRICE_DIFFERENCE_SQL = f"""
SELECT DISTINCT delivery_id, line_no,
       CAST({_duck_decimal('actual_price', 'DECIMAL(18,2)')} - {_duck_decimal('discounted_price', 'DECIMAL(18,2)')}
            AS DECIMAL(19,2)) AS price_difference
FROM listing_rows
"""

RATING_BUCKET_SQL = f"""
SELECT DISTINCT delivery_id, line_no,
       {_duck_label(_duck_lenient('rating', 'DECIMAL(9,6)'), specs.RATING_BANDS)} AS rating_bucket
FROM listing_rows
"""

RATING_STRENGTH_SQL = f"""
SELECT DISTINCT delivery_id, line_no,
       {_duck_label(_duck_int('rating_count'), specs.STRENGTH_BANDS)} AS rating_strength
FROM listing_rows
"""

DISCOUNT_BUCKET_SQL = f"""
SELECT DISTINCT delivery_id, line_no,
       {_duck_label(_duck_int('discount_percentage'), specs.DISCOUNT_BANDS)} AS discount_bucket
FROM listing_rows
"""

RATING_STRENGTH_SCORE_SQL = f"""
SELECT DISTINCT delivery_id, line_no,
       {_duck_score(_duck_int('rating_count'), specs.STRENGTH_BANDS)} AS rating_strength_score
FROM listing_rows
"""

RATING_BUCKET_SCORE_SQL = f"""
SELECT DISTINCT delivery_id, line_no,
       {_duck_score(_duck_lenient('rating', 'DECIMAL(9,6)'), specs.RATING_BANDS)} AS rating_bucket_score
FROM listing_rows
"""

RENAME_COLUMNS_SQL = """
SELECT product_id, product_name AS product_title, category, discounted_price, actual_price,
       discount_percentage, rating, rating_count, about_product, user_id, user_name, review_id,
       review_title, review_content, img_link, product_link, delivery_id, line_no, captured_at, landed_at
FROM listing_rows
"""

DROP_INCOMPLETE_ROWS_SQL = f"""
SELECT * FROM ({PARSED_LISTINGS_SQL}) parsed
WHERE {' AND '.join(f'{c} IS NOT NULL' for c in specs.LISTING_COLUMNS + specs.LANDING_COLUMNS)}
"""

BRONZE_REPLAY_DEDUP_SQL = "SELECT DISTINCT * FROM listing_rows"
