"""Ready-to-run queries over a data folder.

Each function takes a SparkSession and the folder holding the input tables
(``listing_rows.parquet``, ``raw_csv_records.parquet``, ``deliveries.parquet``,
``published_products.parquet``, ``published_top_products.parquet``) and returns
the query's DataFrame without running it.  Jobs that must write (sinks,
refreshes, streams) write below the session's checkpoint folder and return what
they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens import specs
from marketlens.functions.banding import band_label, band_score
from marketlens.functions.parsing import lenient_decimal, parse_decimal_text, parse_int_text
from marketlens.operators import (alerts, audits, cleaning, graph, history, item_matching, models, overlap, price_cuts, price_index,
                                  profiling, publish_audit, reports, reviewers, rollups, serving, sketches, title_search)
from marketlens.plans import refresh, star, upkeep
from marketlens.session import scratch_path
from marketlens.sources import bronze, parquet, versions
from marketlens.sources import csv_records as csv
from marketlens.tables import read_table


def listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Landed listing rows as delivered (all text, plus delivery and capture stamps)."""
    return read_table(spark, folder, "listing_rows")


def silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver listings over the folder's landed listing rows."""
    return cleaning.silver_listings(listing_rows(spark, folder))


def distinct_silver(spark: SparkSession, folder: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Silver with each landed record (delivery_id, line_no) once, projected to ``columns`` first."""
    clean = silver(spark, folder)
    if columns is not None:
        clean = clean.select(*columns)
    return cleaning.distinct_landed(clean)


REVIEW_COLUMNS = ("product_id", "delivery_id", "line_no", "captured_at", "user_id", "user_name", "review_id",
                  "review_title")


# ---- parsing and banding, one row per landed record ------------------------------------

def parse_numeric_text(spark: SparkSession, folder: str) -> DataFrame:
    """Prices, percentage and rating count parsed from text, one row per landed record."""
    raw = listing_rows(spark, folder)
    return cleaning.landed_measures(raw, {
        "discounted_price": parse_decimal_text("discounted_price", specs.PRICE_TYPE),
        "actual_price": parse_decimal_text("actual_price", specs.PRICE_TYPE),
        "discount_percentage": parse_int_text("discount_percentage"),
        "rating_count": parse_int_text("rating_count"),
    })


def lenient_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Rating cast from trimmed text (NULL unless it is a number), one row per landed record."""
    raw = listing_rows(spark, folder)
    return cleaning.landed_measures(raw, {"rating": lenient_decimal("rating", specs.RATING_TYPE)})


def price_difference(spark: SparkSession, folder: str) -> DataFrame:
    """List price minus selling price per landed record; negative when sold above list."""
    raw = listing_rows(spark, folder)
    return cleaning.landed_measures(raw, {"price_difference": cleaning.price_difference(
        parse_decimal_text("actual_price"), parse_decimal_text("discounted_price"))})


def rating_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Rating band label per landed record."""
    raw = listing_rows(spark, folder)
    return cleaning.landed_measures(raw, {"rating_bucket": band_label(lenient_decimal("rating"), specs.RATING_BANDS)})


def rating_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Rating-count band label per landed record."""
    raw = listing_rows(spark, folder)
    return cleaning.landed_measures(raw, {"rating_strength": band_label(parse_int_text("rating_count"),
                                                                        specs.STRENGTH_BANDS)})


def discount_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Discount band label per landed record."""
    raw = listing_rows(spark, folder)
    return cleaning.landed_measures(raw, {"discount_bucket": band_label(parse_int_text("discount_percentage"),
                                                                        specs.DISCOUNT_BANDS)})


def rating_strength_score(spark: SparkSession, folder: str) -> DataFrame:
    """Rating-count band score (1-4) per landed record."""
    raw = listing_rows(spark, folder)
    return cleaning.landed_measures(raw, {"rating_strength_score": band_score(parse_int_text("rating_count"),
                                                                              specs.STRENGTH_BANDS)})


def rating_bucket_score(spark: SparkSession, folder: str) -> DataFrame:
    """Rating band score (1-4) per landed record."""
    raw = listing_rows(spark, folder)
    return cleaning.landed_measures(raw, {"rating_bucket_score": band_score(lenient_decimal("rating"),
                                                                            specs.RATING_BANDS)})


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Listing rows with product_name renamed product_title in place."""
    return cleaning.rename_columns(listing_rows(spark, folder))


def drop_incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed listing rows without a NULL in any column; repeats kept."""
    return cleaning.drop_incomplete_rows(cleaning.parse_measures(listing_rows(spark, folder)))


def bronze_replay_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each landed record, removing rows a replayed delivery landed twice."""
    return cleaning.distinct_landed(listing_rows(spark, folder))


def silver_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver into a fresh folder (row count logged from the write) and read it back."""
    return refresh.build_silver(listing_rows(spark, folder), scratch_path(spark, "silver"))


# ---- gold reports -----------------------------------------------------------------------

def product_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product: mean rating, peak rating count, lowest price, cheapest row's attributes."""
    return reports.product_summary(silver(spark, folder))


def category_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per exact category string: rows and rounded means."""
    return reports.category_summary(silver(spark, folder))


def discount_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """How ratings and rating volume vary with the depth of discount."""
    return reports.discount_effectiveness(silver(spark, folder))


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, the rows ranked in the top five by rating count and scores, ties kept."""
    return reports.top_products(silver(spark, folder))


def category_dense_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Every silver row with its dense rank inside its category."""
    return reports.category_dense_rank(silver(spark, folder))


# ---- profiling --------------------------------------------------------------------------

def non_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL values per column of the raw listing rows."""
    return profiling.non_null_counts(listing_rows(spark, folder))


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per column on raw and parsed rows, in one pass, and on the rows left after dropping incomplete ones."""
    raw = listing_rows(spark, folder)
    parsed = cleaning.parsed_measures(raw)
    parsed_cols = {c: parsed.get(c, F.col(c)) for c in raw.columns}
    before = profiling.staged_null_counts(raw, {"raw": {c: F.col(c) for c in raw.columns}, "parsed": parsed_cols})
    complete = profiling.null_counts(cleaning.drop_incomplete_rows(cleaning.parse_measures(raw)))
    return before.unionByName(complete.withColumn("stage", F.lit("complete")))


def numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric columns of silver with their types and positions."""
    return profiling.numeric_columns(silver(spark, folder))


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count and exact sum of every numeric silver column."""
    return profiling.numeric_profile(silver(spark, folder))


def null_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Per parsed column, its NULL count and a pass/fail verdict."""
    return profiling.null_validation(cleaning.parse_measures(listing_rows(spark, folder)))


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For eight candidate keys of silver, how many key values repeat."""
    return profiling.duplicate_key_audit(silver(spark, folder))


def duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows repeated in every listing column, with their multiplicity."""
    return profiling.duplicate_rows(silver(spark, folder))


def format_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Raw discounted prices that are not a rupee amount, repeats kept."""
    return profiling.format_violations(listing_rows(spark, folder))


def drop_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Why rows are dropped on the way to silver: NULLs per column and alone."""
    return profiling.drop_reason_counts(cleaning.parse_measures(listing_rows(spark, folder)))


def layer_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per layer of a refresh: silver is built once (written), and every gold count reads it back."""
    raw = listing_rows(spark, folder)
    clean = refresh.build_silver(raw, scratch_path(spark, "silver"))
    return profiling.layer_row_counts({
        "raw": raw,
        "silver": clean,
        "product_summary": reports.product_summary(clean),
        "category_summary": reports.category_summary(clean),
        "top_products": reports.top_products(clean),
        "discount_effectiveness": reports.discount_effectiveness(clean),
    })


# ---- per-product history ----------------------------------------------------------------

def latest_listing_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's latest silver snapshot."""
    return history.latest_snapshot(silver(spark, folder))


def discount_engagement_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings gained per day and change of rating while each discount band applied to a product."""
    return history.discount_engagement_effect(silver(spark, folder))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's first, last, lowest and highest price and distinct prices."""
    return history.price_history(silver(spark, folder))


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a product's price between consecutive snapshots."""
    return history.price_change_events(silver(spark, folder))


def rating_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Each snapshot's rating with the mean of its last three snapshots."""
    return history.rating_moving_average(silver(spark, folder))


def rating_count_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's rating-count growth per day between first and last snapshot."""
    return history.rating_count_velocity(silver(spark, folder))


# ---- roll-ups, audits and distribution summaries ---------------------------------------

def genuine_discount_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every snapshot's advertised discount beside the real cut from the product's lowest price of the 30 days before."""
    return price_cuts.genuine_discounts(silver(spark, folder))


def category_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly price index of every category, unmoved by products that enter or leave."""
    return price_index.category_price_index(silver(spark, folder))


def category_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Months in which a category's prices jumped, with the product that moved most."""
    return price_index.category_price_alerts(silver(spark, folder))


def category_level_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, products and mean rating at every prefix level of the category path."""
    return rollups.category_level_rollup(silver(spark, folder))


def discount_band_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per top-level category and discount band, one column per band."""
    return rollups.discount_band_pivot(silver(spark, folder))


def rating_discount_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and mean rating count per rating band x discount band, with subtotals."""
    return rollups.rating_discount_cube(silver(spark, folder))


def monthly_discount_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """The discount-effectiveness report per capture month."""
    return rollups.monthly_discount_effectiveness(silver(spark, folder))


def discount_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    """Listings whose stated discount disagrees with their two prices."""
    return audits.discount_consistency_check(silver(spark, folder))


def price_above_list_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per category, listings selling above their list price."""
    return audits.price_above_list_audit(silver(spark, folder))


def product_category_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Products filed under more than one category string."""
    return audits.product_category_conflicts(silver(spark, folder))


def near_duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles shared by several product ids after case, space and width normalisation."""
    return audits.near_duplicate_titles(silver(spark, folder))


def heavy_hitter_products(spark: SparkSession, folder: str) -> DataFrame:
    """The products with the most silver rows (ties at the boundary kept)."""
    return audits.heavy_hitter_products(silver(spark, folder))


def late_row_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery, how many rows were captured more than a day before landing."""
    return audits.late_row_audit(listing_rows(spark, folder))


def approx_distinct_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct products per category (HyperLogLog++)."""
    return sketches.approx_distinct_products(silver(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile price per category."""
    return sketches.approx_price_quantiles(silver(spark, folder))


def exact_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact price quartiles per discount band."""
    return sketches.exact_price_quantiles(silver(spark, folder))


def top_discounted_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most deeply discounted listing records."""
    return sketches.top_discounted_listings(silver(spark, folder))


def stratified_listing_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible 1% sample of silver, the same fraction in every category."""
    return sketches.stratified_sample(silver(spark, folder))


# ---- delivered files and bronze ---------------------------------------------------------

def csv_records(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered CSV files, one row per CSV record."""
    return read_table(spark, folder, "raw_csv_records")


def deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of delivered folders."""
    return read_table(spark, folder, "deliveries")


def _bronze_columns(records: DataFrame) -> list[str]:
    """The bronze columns followed by any other header names the files carry."""
    names = csv.header_names(records)
    return list(bronze.BRONZE_COLUMNS) + [n for n in names if n not in bronze.BRONZE_COLUMNS]


def csv_scan_multiline(spark: SparkSession, folder: str) -> DataFrame:
    """All-string rows of every delivered CSV record, fields matched by each file's header."""
    records = csv_records(spark, folder)
    return csv.parse_records(records, _bronze_columns(records))


def csv_scan_permissive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with padded or cut values; malformed ones flagged and also written to a quarantine folder."""
    records = csv_records(spark, folder)
    columns = _bronze_columns(records)
    path = scratch_path(spark, "permissive-scan")
    bronze.write_bronze(csv.parse_records(records, columns, corrupt_column=bronze.CORRUPT_RECORD), path)
    rows = bronze.read_bronze(spark, path, (*columns, bronze.CORRUPT_RECORD))
    bronze.write_quarantine(rows, scratch_path(spark, "quarantine"))
    return rows.select(*columns, "delivery_id", "record_no", bronze.CORRUPT_RECORD)


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Column types inferred over the delivered files that carry exactly the expected header."""
    return csv.infer_types_of_matching_files(csv_records(spark, folder), specs.LISTING_COLUMNS)


def csv_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file, columns missing, extra or moved against the expected header."""
    return csv.header_drift(csv_records(spark, folder), specs.LISTING_COLUMNS)


def delivery_guard(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery, whether its folder holds exactly one file, why not, and the file suffix."""
    return bronze.delivery_guard(deliveries(spark, folder))


def bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the folder's CSV deliveries into a fresh bronze folder and read it back."""
    root = scratch_path(spark, "bronze-ingest")
    return bronze.ingest(csv_records(spark, folder), deliveries(spark, folder),
                         f"{root}/bronze", f"{root}/quarantine")


def bronze_union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Rows from CSV deliveries and landed listings stacked by column name."""
    records = csv_records(spark, folder)
    from_csv = csv.parse_records(records, _bronze_columns(records))
    landed = listing_rows(spark, folder).select(*specs.LISTING_COLUMNS, "delivery_id",
                                                F.col("line_no").alias("record_no"))
    columns = list(bronze.BRONZE_COLUMNS) + ["delivery_id", "record_no"]
    return bronze.union_by_name([from_csv.select(*columns), landed], columns)


def delivery_quality_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per delivery and column against earlier deliveries; alerts also go to a folder of their own."""
    checked = scratch_path(spark, "delivery-quality")
    alerts.delivery_quality(listing_rows(spark, folder)).write.parquet(checked)
    result = spark.read.parquet(checked)
    result.where("alert").write.parquet(scratch_path(spark, "delivery-alerts"))
    return result


# ---- reviewers and review text ----------------------------------------------------------

def reviewer_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per review position of each listing record's reviewer lists."""
    return reviewers.reviewer_explode(distinct_silver(spark, folder, REVIEW_COLUMNS))


def reviewer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer, distinct products and reviews and first capture time."""
    # Distinct counts and the earliest capture do not change with copies of a record, so no de-duplication.
    records = silver(spark, folder).select(*REVIEW_COLUMNS)
    exploded = reviewers.reviewer_explode(records, carry=("captured_at",))
    return reviewers.reviewer_activity(exploded)


def review_term_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts of review titles, with the products using each word."""
    columns = ("product_id", "delivery_id", "line_no", "review_title")
    return reviewers.review_term_frequency(distinct_silver(spark, folder, columns))


# ---- serving tables -----------------------------------------------------------------------

def published_products(spark: SparkSession, folder: str) -> DataFrame:
    """The serving copy of the product summary, as found."""
    return read_table(spark, folder, "published_products")


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Label values outside their allowed values in the serving product table."""
    return serving.domain_violations(published_products(spark, folder), specs.PRODUCT_SUMMARY_CONTRACT.domains)


def not_null_violations(spark: SparkSession, folder: str) -> DataFrame:
    """NULL ranks in the serving top-products table."""
    return serving.not_null_violations(read_table(spark, folder, "published_top_products"),
                                       specs.TOP_PRODUCTS_CONTRACT.required)


def conform_to_contract(spark: SparkSession, folder: str) -> DataFrame:
    """The category summary cast to its serving types, refusing values that do not fit."""
    return serving.conform(reports.category_summary(silver(spark, folder)), specs.CATEGORY_SUMMARY_CONTRACT)


def serving_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The serving product table without repeated rows, and how often each was written."""
    table = scratch_path(spark, "serving-dedup")
    versions.replace(published_products(spark, folder), table)
    return serving.dedup_table(spark, table)


UPSERT_RUN_TIME = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def product_summary_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The serving product table after merging a fresh product summary into it."""
    table = scratch_path(spark, "serving-upsert")
    versions.replace(published_products(spark, folder), table)
    return serving.upsert_serving_table(spark, table, reports.product_summary(silver(spark, folder)), UPSERT_RUN_TIME)


def listing_at_publish_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every published product beside the listing in force when it was published."""
    return publish_audit.listing_at_publish_time(published_products(spark, folder), silver(spark, folder))


def relink_removed_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every published product without a current listing, the five current ones with the best matching titles."""
    latest = latest_listing_snapshot(spark, folder).select("product_id", "product_title")
    return title_search.relink_removed_products(published_products(spark, folder), latest)


def published_vs_fresh_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Products added, removed or changed between the serving table and a fresh summary."""
    fresh = reports.product_summary(silver(spark, folder))
    return serving.published_vs_fresh(fresh, published_products(spark, folder))


# ---- Parquet sinks and refresh jobs --------------------------------------------------------

def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver to a fresh folder, read it back and profile the round trip."""
    path = scratch_path(spark, "silver-round-trip")
    parquet.overwrite(silver(spark, folder), path)
    return parquet.round_trip_profile(spark.read.parquet(path))


OVERWRITE_CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def parquet_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Write the discount report of all silver, then of silver landed before the cutoff, to one folder."""
    path = scratch_path(spark, "discount-effectiveness")
    clean = silver(spark, folder)
    parquet.overwrite(reports.discount_effectiveness(clean), path)
    early = clean.where(F.col("landed_at") < F.lit(OVERWRITE_CUTOFF))
    parquet.overwrite(reports.discount_effectiveness(early), path)
    return spark.read.parquet(path)


def silver_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver partitioned by capture month and count the rows of each partition read back."""
    path = scratch_path(spark, "silver-by-month")
    clean = silver(spark, folder).withColumn("capture_month", rollups.capture_month())
    parquet.overwrite_partitions(clean, path, ["capture_month"])
    back = spark.read.schema(clean.schema).option("basePath", path).parquet(path)
    return back.groupBy("capture_month").agg(F.count(F.lit(1)).alias("row_count"))


def gold_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the four reports to Parquet and serving tables; rows per sink."""
    root = scratch_path(spark, "gold-publish")
    clean = refresh.build_silver(listing_rows(spark, folder), f"{root}/silver")
    return refresh.publish_gold(clean, f"{root}/gold", f"{root}/serving")


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ensure tables, land CSV deliveries, build silver, publish gold; rows per layer and sink."""
    root = scratch_path(spark, "full-refresh")
    return refresh.full_refresh(csv_records(spark, folder), deliveries(spark, folder), root)


def bi_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Silver as five joinable tables for BI tools; their rows and orphaned keys."""
    return star.write_star_schema(silver(spark, folder), scratch_path(spark, "star-schema"))


def product_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of a product's listing with the period it was valid, kept as a stored table."""
    return upkeep.update_product_history(listing_rows(spark, folder), scratch_path(spark, "product-history"))


def product_summary_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What each delivery added to the product summary or changed in it."""
    return upkeep.update_summary_feed(listing_rows(spark, folder), scratch_path(spark, "summary-feed"))


def incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh silver and gold from the deliveries not yet processed; rows each committed delivery added."""
    root = scratch_path(spark, "incremental-refresh")
    return refresh.incremental_refresh(listing_rows(spark, folder), deliveries(spark, folder), root)


# ---- graphs and models -----------------------------------------------------------------------

def product_reviewer_components(spark: SparkSession, folder: str) -> DataFrame:
    """Products grouped into components linked by shared reviewers."""
    records = silver(spark, folder).select(*REVIEW_COLUMNS)
    edges = graph.reviewer_edges(reviewers.reviewer_explode(records))
    return graph.connected_products(records.select("product_id"), edges)


def same_item_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products whose titles share at least 70% of their words."""
    return item_matching.same_item_candidates(latest_listing_snapshot(spark, folder).select("product_id", "product_title"))


def item_master(spark: SparkSession, folder: str) -> DataFrame:
    """One record per item, over all product ids that sell it; the map from products to items is written first."""
    latest = latest_listing_snapshot(spark, folder).select("product_id", "product_title", "discounted_price", "rating", "rating_count")
    table = scratch_path(spark, "product-items")
    versions.replace(item_matching.product_items(latest), table)
    return item_matching.item_master(latest, versions.read(spark, table))


def reviewer_overlap_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """For every product the five products that share most reviewers with it."""
    return overlap.reviewer_overlap_pairs(silver(spark, folder))


def reviewer_product_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Random-walk rank of reviewers and products over their graph."""
    edges = graph.reviewer_edges(reviewers.reviewer_explode(silver(spark, folder).select(*REVIEW_COLUMNS)))
    return graph.random_walk_rank(edges)


def rating_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares fit of rating on discount and log rating count, with R squared."""
    return models.rating_regression(silver(spark, folder))


def rating_bucket_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out listings with their true and predicted rating band."""
    return models.rating_bucket_classifier(silver(spark, folder))


def product_title_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Products clustered by the words of their title and description."""
    return models.product_title_clusters(silver(spark, folder))


def rating_bucket_classifier_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out accuracy of the rating-band classifier next to always guessing the most common band."""
    return models.classifier_accuracy(models.rating_bucket_classifier(silver(spark, folder)))


def product_title_cluster_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The five most frequent title terms of each title cluster, to name the clusters."""
    clean = silver(spark, folder)
    return models.cluster_terms(clean, models.product_title_clusters(clean))
