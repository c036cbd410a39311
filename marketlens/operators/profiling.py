"""Data-quality profiles and audits.

Each profile is one aggregation pass over its input, however many columns it
covers: the per-column counts are computed side by side in a single ``agg`` and
then unpivoted into rows.  The duplicate-key audit scans once for all candidate
keys with grouping sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators.cleaning import PARSED_LISTINGS_SQL, with_silver

# A well-formed price: the rupee sign, digits or commas, optionally a dot and digits.
RUPEE_PRICE = r"^₹[0-9,]+(\.[0-9]+)?\z"

# Candidate keys audited for duplicates, each a tuple of column names.
CANDIDATE_KEYS = (
    ("product_id",), ("user_id",), ("user_name",), ("review_id",), ("review_title",),
    ("product_id", "user_id", "review_id"),
    ("product_id", "user_id", "user_name"),
    ("product_id", "user_id", "review_id", "rating", "discounted_price"),
)


def _quoted(c: str) -> str:
    return f"`{c}`"


def unpivot_wide(wide: DataFrame, columns: Sequence[str], value_names: Sequence[str],
                 label: str = "column_name") -> DataFrame:
    """Turn one wide row of ``<value>__<column>`` fields into one row per column."""
    structs = [
        F.struct(F.lit(c).alias(label), *[F.col(_quoted(f"{v}__{c}")).alias(v) for v in value_names])
        for c in columns
    ]
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def non_null_counts(df: DataFrame) -> DataFrame:
    """Per column, the number of non-NULL values (empty strings count as values)."""
    wide = df.agg(*[F.count(F.col(_quoted(c))).alias(f"non_null_count__{c}") for c in df.columns])
    return unpivot_wide(wide, df.columns, ["non_null_count"])


def null_counts(df: DataFrame) -> DataFrame:
    """Per column, the number of NULLs; an empty table counts 0."""
    wide = df.agg(*[F.count_if(F.col(_quoted(c)).isNull()).alias(f"null_count__{c}") for c in df.columns])
    return unpivot_wide(wide, df.columns, ["null_count"])


def staged_null_counts(df: DataFrame, stages: Mapping[str, Mapping[str, F.Column]]) -> DataFrame:
    """NULL counts of several stages of one table, in one pass over ``df``.

    ``stages`` maps a stage name to the stage's columns as expressions over ``df``.
    """
    aggs, labels = [], []
    for s_index, (stage, columns) in enumerate(stages.items()):
        for name, expr in columns.items():
            aggs.append(F.count_if(expr.isNull()).alias(f"n{s_index}__{name}"))
            labels.append((stage, name, f"n{s_index}__{name}"))
    wide = df.agg(*aggs)
    structs = [F.struct(F.lit(stage).alias("stage"), F.lit(name).alias("column_name"),
                        F.col(_quoted(field)).alias("null_count")) for stage, name, field in labels]
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_column_fields(df: DataFrame) -> list[tuple[int, T.StructField]]:
    """(1-based position, field) of each numeric column, in schema order."""
    return [(i + 1, f) for i, f in enumerate(df.schema.fields) if isinstance(f.dataType, NUMERIC_TYPES)]


def numeric_columns(df: DataFrame) -> DataFrame:
    """One row per numeric column: name, lower-case SQL type and position in the schema."""
    spark = df.sparkSession
    rows = [(f.name, f.dataType.simpleString(), pos) for pos, f in numeric_column_fields(df)]
    schema = "column_name STRING, data_type STRING, position INT"
    return spark.createDataFrame(rows, schema)


def numeric_profile(df: DataFrame, places: int = 3) -> DataFrame:
    """Count and exact sum (half up to ``places``) of every numeric column, in one pass."""
    fields = [f for _, f in numeric_column_fields(df)]
    aggs = []
    for f in fields:
        c = F.col(_quoted(f.name))
        exact = c.cast("decimal(38,6)") if isinstance(f.dataType, T.DecimalType) else c.cast("decimal(38,0)")
        aggs.append(F.count(c).alias(f"value_count__{f.name}"))
        aggs.append(F.round(F.sum(exact), places).cast(f"decimal(38,{places})").alias(f"value_sum__{f.name}"))
    wide = df.agg(*aggs)
    return unpivot_wide(wide, [f.name for f in fields], ["value_count", "value_sum"])


def null_validation(df: DataFrame) -> DataFrame:
    """Per column: NULL count and a verdict that passes only at zero NULLs."""
    return null_counts(df).withColumn("passed", F.col("null_count") == 0)


def _key_label(key: Sequence[str]) -> str:
    return ",".join(key)


def _digest(df: DataFrame, column: str) -> F.Column:
    """The column, or the digest of its text if it is a string (NULL stays NULL)."""
    c = F.col(_quoted(column))
    return (F.unhex(F.sha2(c, 256)) if isinstance(df.schema[column].dataType, T.StringType) else c).alias(column)


def duplicate_key_audit(df: DataFrame, keys: Iterable[Sequence[str]] = CANDIDATE_KEYS) -> DataFrame:
    """Per candidate key, how many distinct key values are held by two or more rows.

    All keys are counted in one scan with grouping sets.  Sets are told apart by
    ``grouping_id`` because key values may themselves be NULL.
    """
    keys = [tuple(k) for k in keys]
    columns = list(dict.fromkeys(c for k in keys for c in k))
    # Text is compared by digest, so long values are not copied into every grouping set.
    projected = df.select(*[_digest(df, c) for c in columns])
    width = len(columns)

    def gid(key: Sequence[str]) -> int:
        bits = 0
        for i, c in enumerate(columns):
            if c not in key:
                bits |= 1 << (width - 1 - i)
        return bits

    grouped = projected.groupingSets([list(k) for k in keys], *columns).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("gid"))
    per_set = grouped.groupBy("gid").agg(F.count_if(F.col("n") > 1).alias("duplicate_groups"))
    labels = projected.sparkSession.createDataFrame(
        [(gid(k), _key_label(k), i) for i, k in enumerate(keys)], "gid BIGINT, key_columns STRING, ord INT")
    return (labels.join(per_set, on="gid", how="left")
            .select("key_columns", F.coalesce("duplicate_groups", F.lit(0)).cast("bigint").alias("duplicate_groups")))


def duplicate_rows(df: DataFrame, ignore: Iterable[str] = ("delivery_id", "line_no", "landed_at"),
                   report: Sequence[str] = ("product_id", "captured_at")) -> DataFrame:
    """Value combinations (all columns but ``ignore``) that occur twice or more, with their count."""
    ignore = set(ignore)
    compared = [c for c in df.columns if c not in ignore]
    # Columns that are reported stay as they are; all other text is grouped by digest.
    slim = df.select(*[F.col(_quoted(c)) if c in report else _digest(df, c) for c in compared])
    counted = slim.groupBy(*compared).agg(F.count(F.lit(1)).alias("count"))
    return counted.where(F.col("count") >= 2).select(*report, "count")


def format_violations(df: DataFrame, column: str = "discounted_price", pattern: str = RUPEE_PRICE,
                      report: Sequence[str] = ("product_id",),
                      keys: Sequence[str] = ("delivery_id", "line_no")) -> DataFrame:
    """Rows whose non-NULL ``column`` does not wholly match ``pattern``; repeats are kept."""
    c = F.col(column)
    return df.where(c.isNotNull() & ~c.rlike(pattern)).select(*report, column, *keys)


def drop_reason_counts(parsed: DataFrame) -> DataFrame:
    """Why rows are dropped: per column, rows where it is NULL and rows where it is the only NULL.

    A final ``*`` row counts every row with any NULL (the rows a complete-row
    filter drops).  One pass over the input.
    """
    cols = parsed.columns
    nulls = sum((F.col(_quoted(c)).isNull().cast("int") for c in cols), F.lit(0))
    tagged = parsed.select(*[F.col(_quoted(c)).isNull().alias(c) for c in cols], nulls.alias("_nulls"))
    aggs = []
    for c in cols:
        flag = F.col(_quoted(c))
        aggs.append(F.count_if(flag).alias(f"rows_null__{c}"))
        aggs.append(F.count_if(flag & (F.col("_nulls") == 1)).alias(f"rows_only__{c}"))
    aggs.append(F.count_if(F.col("_nulls") > 0).alias("rows_null__*"))
    aggs.append(F.lit(None).cast("bigint").alias("rows_only__*"))
    wide = tagged.agg(*aggs)
    per_column = unpivot_wide(wide, cols + ["*"], ["rows_null", "rows_only"])
    return per_column.where((F.col("rows_null") > 0) | (F.col("column_name") == "*"))


def layer_row_counts(layers: Mapping[str, DataFrame]) -> DataFrame:
    """One row per named layer with its row count, as one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"), "row_count")
             for name, df in layers.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


_RAW_COLUMNS = ("product_id", "product_name", "category", "discounted_price", "actual_price",
                "discount_percentage", "rating", "rating_count", "about_product", "user_id", "user_name",
                "review_id", "review_title", "review_content", "img_link", "product_link", "delivery_id",
                "line_no", "captured_at", "landed_at")
_SILVER_COLUMNS = ("product_id", "product_title", "category", "discounted_price", "actual_price",
                   "discount_percentage", "rating", "rating_count", "about_product", "user_id", "user_name",
                   "review_id", "review_title", "review_content", "img_link", "product_link", "delivery_id",
                   "line_no", "captured_at", "landed_at", "price_difference", "rating_bucket",
                   "rating_strength", "discount_bucket")


def _union_per_column(template: str, columns: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(template.format(c=c) for c in columns)


# DuckDB SQL for non_null_counts over view listing_rows.
NON_NULL_COUNTS_SQL = _union_per_column(
    "SELECT '{c}' AS column_name, count({c}) AS non_null_count FROM listing_rows", _RAW_COLUMNS)

# DuckDB SQL for null_counts (raw, parsed and complete stages) over view listing_rows.
NULL_COUNTS_SQL = (
    f"WITH parsed AS ({PARSED_LISTINGS_SQL}),\n"
    f"complete AS (SELECT * FROM parsed WHERE {' AND '.join(c + ' IS NOT NULL' for c in _RAW_COLUMNS)})\n"
    + "\nUNION ALL\n".join(
        _union_per_column(
            f"SELECT '{stage}' AS stage, '{{c}}' AS column_name, "
            f"CAST(count(*) - count({{c}}) AS BIGINT) AS null_count FROM {table}", _RAW_COLUMNS)
        for stage, table in (("raw", "listing_rows"), ("parsed", "parsed"), ("complete", "complete")))
)

# DuckDB SQL for numeric_columns of silver.
NUMERIC_COLUMNS_SQL = """
SELECT * FROM (VALUES ('discounted_price', 'decimal(18,2)', 4), ('actual_price', 'decimal(18,2)', 5),
  ('discount_percentage', 'int', 6), ('rating', 'decimal(9,6)', 7), ('rating_count', 'int', 8),
  ('delivery_id', 'bigint', 17), ('line_no', 'bigint', 18), ('price_difference', 'decimal(19,2)', 21))
  AS t(column_name, data_type, position)
"""

_NUMERIC_SILVER = ("discounted_price", "actual_price", "discount_percentage", "rating", "rating_count",
                   "delivery_id", "line_no", "price_difference")

# DuckDB SQL for numeric_profile of silver.
NUMERIC_PROFILE_SQL = with_silver(_union_per_column(
    "SELECT '{c}' AS column_name, count({c}) AS value_count, "
    "CAST(round(sum(CAST({c} AS DECIMAL(38,6))), 3) AS DECIMAL(38,3)) AS value_sum FROM silver",
    _NUMERIC_SILVER))

# DuckDB SQL for null_validation of the parsed listing rows.
NULL_VALIDATION_SQL = f"WITH parsed AS ({PARSED_LISTINGS_SQL})\n" + _union_per_column(
    "SELECT '{c}' AS column_name, CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    "count(*) = count({c}) AS passed FROM parsed", _RAW_COLUMNS)

# DuckDB SQL for duplicate_key_audit of silver.
DUPLICATE_KEY_AUDIT_SQL = with_silver("\nUNION ALL\n".join(
    f"SELECT '{_key_label(k)}' AS key_columns, "
    f"(SELECT count(*) FROM (SELECT {', '.join(k)} FROM silver GROUP BY {', '.join(k)} HAVING count(*) > 1))"
    f" AS duplicate_groups" for k in CANDIDATE_KEYS))

_COMPARED = [c for c in _SILVER_COLUMNS if c not in ("delivery_id", "line_no", "landed_at")]

# DuckDB SQL for duplicate_rows of silver.
DUPLICATE_ROWS_SQL = with_silver(
    f"SELECT product_id, captured_at, count(*) AS count FROM silver GROUP BY {', '.join(_COMPARED)} "
    f"HAVING count(*) >= 2")

# DuckDB SQL for format_violations over view listing_rows.
FORMAT_VIOLATIONS_SQL = """
SELECT product_id, discounted_price, delivery_id, line_no FROM listing_rows
WHERE discounted_price IS NOT NULL AND NOT regexp_full_match(discounted_price, '₹[0-9,]+(\\.[0-9]+)?')
"""

_NULLS = " + ".join(f"CAST({c} IS NULL AS INTEGER)" for c in _RAW_COLUMNS)

# DuckDB SQL for drop_reason_counts of the parsed listing rows.
DROP_REASON_COUNTS_SQL = (
    f"WITH parsed AS ({PARSED_LISTINGS_SQL}),\n"
    f"tagged AS (SELECT *, {_NULLS} AS nulls FROM parsed)\n"
    "SELECT * FROM (\n"
    + _union_per_column(
        "SELECT '{c}' AS column_name, count_if({c} IS NULL) AS rows_null, "
        "count_if({c} IS NULL AND nulls = 1) AS rows_only FROM tagged", _RAW_COLUMNS)
    + "\nUNION ALL\nSELECT '*', count_if(nulls > 0), CAST(NULL AS BIGINT) FROM tagged\n"
    ") WHERE rows_null > 0 OR column_name = '*'"
)
