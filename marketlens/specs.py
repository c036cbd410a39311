"""Column lists, band definitions and serving-table contracts for listing data."""

from __future__ import annotations

import re
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import types as T

# The sixteen text columns of a listings export, in export order.
LISTING_COLUMNS = (
    "product_id", "product_name", "category", "discounted_price", "actual_price",
    "discount_percentage", "rating", "rating_count", "about_product", "user_id",
    "user_name", "review_id", "review_title", "review_content", "img_link", "product_link",
)

# Columns stamped on each landed record.
LANDING_COLUMNS = ("delivery_id", "line_no", "captured_at", "landed_at")

# Optional column some CSV deliveries append.
SELLER_NOTE = "seller_note"

RENAMES = {"product_name": "product_title"}

# Target types of the parsed measures.
PRICE_TYPE = "decimal(18,2)"
PRICE_DIFFERENCE_TYPE = "decimal(19,2)"
RATING_TYPE = "decimal(9,6)"
COUNT_TYPE = "int"

DECIMAL_MEASURES = ("discounted_price", "actual_price")
INTEGER_MEASURES = ("discount_percentage", "rating_count")
LENIENT_MEASURES = ("rating",)
MEASURES = DECIMAL_MEASURES + INTEGER_MEASURES + LENIENT_MEASURES

DERIVED_COLUMNS = ("price_difference", "rating_bucket", "rating_strength", "discount_bucket")


@dataclass(frozen=True)
class BandSpec:
    """Ordered bands over one measure.

    ``bands`` runs from the highest band down: (inclusive lower bound, label).
    Anything below the last bound, NULL included, gets ``lowest``.  Scores run
    from ``len(bands) + 1`` for the top band down to 1 for ``lowest``.
    """

    measure: str
    output: str
    bands: tuple[tuple[Decimal, str], ...]
    lowest: str

    @property
    def labels(self) -> tuple[str, ...]:
        return tuple(label for _, label in self.bands) + (self.lowest,)

    def score_of(self, label: str) -> int:
        return len(self.labels) - self.labels.index(label)


# Rating bands: >= 4.5 Excellent, >= 4.0 Good, >= 3.0 Average, else Poor.
RATING_BANDS = BandSpec(
    "rating", "rating_bucket",
    ((Decimal("4.5"), "Excellent"), (Decimal("4.0"), "Good"), (Decimal("3.0"), "Average")),
    "Poor",
)
# Rating-count bands: >= 10000 Very High, >= 1000 High, >= 100 Medium, else Low.
STRENGTH_BANDS = BandSpec(
    "rating_count", "rating_strength",
    ((Decimal(10000), "Very High"), (Decimal(1000), "High"), (Decimal(100), "Medium")),
    "Low",
)
# Discount bands: >= 80 Very High Discount, >= 50 High Discount, >= 20 Medium Discount, else Low Discount.
DISCOUNT_BANDS = BandSpec(
    "discount_percentage", "discount_bucket",
    ((Decimal(80), "Very High Discount"), (Decimal(50), "High Discount"),
     (Decimal(20), "Medium Discount")),
    "Low Discount",
)
BAND_SPECS = (RATING_BANDS, STRENGTH_BANDS, DISCOUNT_BANDS)


@dataclass(frozen=True)
class TableContract:
    """Declared columns of a serving table and which of them must not be NULL."""

    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    domains: tuple[tuple[str, tuple[str, ...]], ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema.fields)


_SIMPLE_TYPES = {
    "STRING": T.StringType(), "INT": T.IntegerType(), "BIGINT": T.LongType(), "FLOAT": T.FloatType(),
    "DOUBLE": T.DoubleType(), "BOOLEAN": T.BooleanType(), "TIMESTAMP": T.TimestampType(),
}


def schema_of(ddl: str) -> T.StructType:
    """A StructType from ``name TYPE, ...`` text; works without a running session."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", ddl.strip()):
        name, type_name = part.split(None, 1)
        type_name = type_name.strip().upper()
        decimal = re.fullmatch(r"DECIMAL\((\d+),\s*(\d+)\)", type_name)
        data_type = T.DecimalType(int(decimal[1]), int(decimal[2])) if decimal else _SIMPLE_TYPES[type_name]
        fields.append(T.StructField(name, data_type, True))
    return T.StructType(fields)


_schema = schema_of


PRODUCT_SUMMARY_CONTRACT = TableContract(
    "product_summary",
    _schema("product_id STRING, product_title STRING, category STRING, avg_rating DOUBLE, "
            "rating_count INT, discounted_price FLOAT, actual_price FLOAT, discount_percentage INT, "
            "price_difference FLOAT, rating_bucket STRING, rating_strength STRING"),
    domains=(("rating_bucket", RATING_BANDS.labels), ("rating_strength", STRENGTH_BANDS.labels)),
)
CATEGORY_SUMMARY_CONTRACT = TableContract(
    "category_summary",
    _schema("category STRING, total_products INT, avg_rating FLOAT, avg_rating_count FLOAT, "
            "avg_discount_percentage FLOAT, avg_price_difference FLOAT"),
    required=("total_products",),
)
TOP_PRODUCTS_CONTRACT = TableContract(
    "top_products",
    _schema("product_id STRING, product_title STRING, category STRING, rating FLOAT, "
            "rating_count INT, discounted_price FLOAT, rank INT"),
    required=("rank",),
)
DISCOUNT_EFFECTIVENESS_CONTRACT = TableContract(
    "discount_effectiveness",
    _schema("discount_bucket STRING, avg_rating DOUBLE, avg_rating_count DOUBLE, total_products INT"),
    required=("discount_bucket", "total_products"),
    domains=(("discount_bucket", DISCOUNT_BANDS.labels),),
)
SERVING_CONTRACTS = {
    c.name: c for c in (PRODUCT_SUMMARY_CONTRACT, CATEGORY_SUMMARY_CONTRACT,
                        TOP_PRODUCTS_CONTRACT, DISCOUNT_EFFECTIVENESS_CONTRACT)
}
REPORT_NAMES = tuple(SERVING_CONTRACTS)
