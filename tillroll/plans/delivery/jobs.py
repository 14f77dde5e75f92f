"""Batch jobs for the delivery service: cleansing, rating ingestion, auditing and reporting."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, xxhash64

from tillroll.operators import (
    audit,
    ingredients,
    labels,
    orders,
    pricing,
    ratings,
    runners,
    settlement,
)
from tillroll.operators.relational import bucket_join, join_reports, skew_join
from tillroll.plans.delivery.rating_tables import (
    append_batch,
    merge_batch,
    get_or_create_ratings_table,
)
from tillroll.plans.feeds import Feeds
from tillroll.sources.tables import Table, store_tables
from tillroll.sources.workspace import (
    choose_bucket_count,
    materialize,
    materialize_bucketed,
    make_scratch_path,
)

log = logging.getLogger(__name__)

# Ratings submitted before this date form the backfill batch, which is merged first.
BACKFILL_END = date(2021, 7, 1)


def clean_order_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the order feed to ``order_lines``, with exclusions and extras parsed into arrays."""
    output_dir = output_dir or make_scratch_path(spark, "order-lines")
    return Table(spark, f"{output_dir}/order_lines").replace(
        Feeds(spark, data_dir).lines
    )


def clean_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dispatch feed to ``deliveries``, with typed columns and status flags."""
    output_dir = output_dir or make_scratch_path(spark, "deliveries")
    return Table(spark, f"{output_dir}/deliveries").replace(
        Feeds(spark, data_dir).deliveries
    )


def append_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, load_id: str = ""
) -> DataFrame:
    """Append the rating feed's daily batches to ``accepted_ratings`` and return that table.

    A batch with any out-of-range rating is rejected in full and recorded in ``rejected_batches``.
    All batches are validated in one pass. Loads are idempotent, keyed on ``load_id``, which
    defaults to a fingerprint of the input files' names, sizes and modification times. To ingest
    new files incrementally, use ``stream_ratings_ingest``.
    """
    output_dir = output_dir or make_scratch_path(spark, "ratings")
    feed = Feeds(spark, data_dir).ratings
    load_id = load_id or _fingerprint_input_files(feed)
    table = get_or_create_ratings_table(spark, f"{output_dir}/accepted_ratings")
    rejected = ratings.rejected_batches(feed)
    rejected_table = Table(spark, f"{output_dir}/rejected_batches").create(
        rejected.schema
    )
    rejected = rejected_table.append(rejected, load_id)
    append_batch(table, ratings.filter_accepted_ratings(feed, rejected), load_id)
    if not rejected.isEmpty():
        log.warning(
            "Some batches of ratings were rejected; see %s", rejected_table.path
        )
    return table.read()


def latest_ratings_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    split: date = BACKFILL_END,
) -> DataFrame:
    """Upsert the rating feed into ``latest_ratings``, which holds each order's current rating.

    The feed is merged in two batches: the backfill before ``split``, then all remaining rows.
    """
    output_dir = output_dir or make_scratch_path(spark, "latest-ratings")
    feed = Feeds(spark, data_dir).ratings
    table = get_or_create_ratings_table(spark, f"{output_dir}/latest_ratings")
    rating_time = col("rating_time")
    is_backfill = rating_time < lit(split).cast("timestamp_ntz")
    for batch in (
        feed.filter(is_backfill),
        feed.filter(~is_backfill | rating_time.isNull()),
    ):
        merge_batch(table, batch)
    return table.read()


def delivery_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``ratings``, then ``delivery_report``, which lists picked-up orders, rated or not."""
    output_dir = output_dir or make_scratch_path(spark, "delivery-report")
    feeds = Feeds(spark, data_dir)
    lines, deliveries = feeds.lines, feeds.deliveries
    valid_ratings = Table(spark, f"{output_dir}/ratings").replace(
        _filter_valid_ratings(feeds)
    )
    report = ratings.delivery_report(lines, deliveries, valid_ratings)
    return Table(spark, f"{output_dir}/delivery_report").replace(report)


def delivery_feed_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each feed's invalid rows with the rules they violate, and return counts per rule."""
    output_dir = output_dir or make_scratch_path(spark, "feed-audit")
    feeds = Feeds(spark, data_dir)
    mismatched = materialize(
        audit.find_mismatched_orders(feeds.lines, feeds.deliveries), "suspect-orders"
    )
    invalid_rows = {
        "bad_customer_orders": audit.find_invalid_lines(
            feeds.customer_orders, mismatched, feeds.names, feeds.toppings
        ),
        "bad_runner_orders": audit.find_invalid_dispatches(
            feeds.runner_orders, mismatched, feeds.runners
        ),
        "bad_rating_feed": audit.find_invalid_ratings(feeds.ratings),
    }
    return audit.count_rule_violations(
        *store_tables(spark, output_dir, invalid_rows).values()
    )


def delivery_settlement_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tariff: pricing.Tariff = settlement.SETTLEMENT_TARIFF,
) -> DataFrame:
    """Bill each picked-up order once, calculate runner pay and return the order settlements.

    Writes ``order_settlements``, ``runner_settlements`` and ``unpriced_lines`` (pizzas that were
    picked up but have no price in the tariff).
    """
    output_dir = output_dir or make_scratch_path(spark, "settlement")
    feeds = Feeds(spark, data_dir)
    raw_lines = feeds.customer_orders
    names = feeds.names
    trips = materialize(settlement.deduplicate_trips(feeds.runner_orders), "trips")
    tables = {
        "order_settlements": settlement.order_settlements(
            feeds.lines, trips, names, tariff
        ),
        "runner_settlements": settlement.runner_settlements(trips, tariff),
        "unpriced_lines": settlement.unpriced_lines(raw_lines, trips, names, tariff),
    }
    return store_tables(spark, output_dir, tables)["order_settlements"]


def delivery_reports_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tariff: pricing.Tariff = pricing.STANDARD_TARIFF,
) -> DataFrame:
    """Write the cleansed feeds and the 27 delivery reports, and return the six summary KPIs.

    All inputs are validated before anything is written. The raw feeds are parsed only once:
    reports read the stored tables ``order_lines``, ``deliveries`` and ``ratings``. Lines are also
    joined to their order's dispatch summary once, and most reports are simple sums of that result.

    Lines and deliveries are bucketed by ``order_id`` once, so per-order steps need no reshuffle.
    If an order is too large for a bucket, each step uses its own shuffles, which can split the
    skewed key.
    """
    output_dir = output_dir or make_scratch_path(spark, "delivery-reports")
    feeds = Feeds(spark, data_dir)
    names = feeds.names
    recipes = feeds.recipes
    toppings = feeds.toppings
    runners_df = feeds.runners
    cleansed = {
        "order_lines": feeds.lines,
        "deliveries": feeds.deliveries,
        "ratings": _filter_valid_ratings(feeds),
    }
    lines, deliveries, valid_ratings = store_tables(
        spark, output_dir, cleansed
    ).values()
    materialize_fn, join_fn = materialize, skew_join
    if num_buckets := choose_bucket_count("order_id", lines, deliveries):
        materialize_fn = partial(
            materialize_bucketed, key="order_id", buckets=num_buckets
        )
        join_fn = bucket_join
        lines = materialize_fn(lines, "lines-by-order")
        deliveries = materialize_fn(deliveries, "deliveries-by-order")
    variants = ingredients.dispatched_variants(
        lines, deliveries, "customer_id", join=join_fn
    )
    dispatched = materialize_fn(variants, "dispatched")
    waits = materialize(
        runners.aggregate_pickup_waits(lines, deliveries, join_fn), "waits"
    )
    priced_orders = materialize(
        pricing.price_orders(dispatched, names, tariff), "priced-orders"
    )
    financial_totals = pricing.aggregate_financial_totals(priced_orders, tariff)
    customer_trips = dispatched.groupBy(
        "order_id", "customer_id", "measured", "km"
    ).agg(F.sum("lines").alias("lines"))

    kpi_reports = {
        "items_ordered": orders.items_ordered(lines),
        "distinct_orders": priced_orders.agg(
            count("order_id").alias("unique_customer_orders")
        ),
        "largest_order": orders.get_max_order_size(priced_orders),
        "fully_customised_count": orders.sum_fully_customised(dispatched),
        "duration_spread": runners.duration_spread(deliveries),
        "base_revenue": pricing.base_revenue(financial_totals),
    }
    detail_reports = {
        "delivery_report": ratings.delivery_report(
            lines, deliveries, valid_ratings, join_fn
        ),
        "order_ingredient_lists": labels.order_ingredient_lists(
            lines, names, recipes, toppings
        ),
        "order_labels": labels.order_labels(lines, names, toppings),
        "ingredient_usage": ingredients.aggregate_ingredient_usage(
            dispatched, recipes, toppings
        ),
        "standard_ingredients": ingredients.standard_ingredients(
            names, recipes, toppings
        ),
        "top_extras": ingredients.top_extras(lines, toppings),
        "top_exclusions": ingredients.top_exclusions(lines, toppings),
        "pickup_latency": runners.average_waits_by_runner(waits),
        "prep_time_by_order_size": runners.average_waits_by_order_size(waits),
        "customer_distance": runners.average_distance_by_customer(customer_trips),
        "delivery_speed": runners.delivery_speed(deliveries),
        "deliveries_by_runner": runners.deliveries_by_runner(deliveries),
        "runner_success_rate": runners.runner_success_rate(deliveries),
        "weekly_signups": runners.weekly_signups(runners_df),
        "delivered_by_product": orders.sum_by_product(dispatched, names),
        "customer_product_mix": orders.customer_product_mix(lines, names),
        "customisation_counts": orders.sum_customisations(dispatched),
        "volume_by_hour": orders.volume_by_hour(lines),
        "volume_by_weekday": orders.volume_by_weekday(lines),
        "revenue_with_extras": pricing.revenue_with_extras(financial_totals),
        "delivery_profit": pricing.delivery_profit(financial_totals),
    }
    stored_reports = store_tables(spark, output_dir, detail_reports | kpi_reports)
    return join_reports([stored_reports[name] for name in kpi_reports])


def _filter_valid_ratings(feeds: Feeds) -> DataFrame:
    return feeds.ratings.filter(~ratings.FIVE_STARS.broken())


def _fingerprint_input_files(feed: DataFrame) -> str:
    """Return a fingerprint of the input files' names, sizes and modification times."""
    metadata_cols = (
        f"_metadata.file_{field}" for field in ("name", "size", "modification_time")
    )
    file_hashes = feed.select(xxhash64(*metadata_cols).alias("file")).distinct()
    return f"files-{file_hashes.agg(bit_xor('file')).first()[0]}"
