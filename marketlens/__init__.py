"""marketlens: Spark-native analytics for marketplace product-listing exports.

Raw listing text is parsed into typed "silver" listings, rolled up into reports
(product, category, top products, discount effectiveness), profiled for data
quality and published to Parquet or serving tables.  Every operator is a plain
DataFrame -> DataFrame (or Column -> Column) function built from Spark built-ins,
so Catalyst plans, prunes and parallelises the work.
"""

__version__ = "0.1.0"
