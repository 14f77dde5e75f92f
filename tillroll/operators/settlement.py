"""Settlement: bill each picked-up order once and calculate runner pay for its trips."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, size, zeroifnull

from tillroll.functions.numbers import lookup_value
from tillroll.operators.cleansing import clean_deliveries
from tillroll.operators.pricing import MONEY_TYPE, STANDARD_TARIFF, Tariff
from tillroll.operators.relational import skew_join

SETTLEMENT_TARIFF = Tariff(
    prices={**STANDARD_TARIFF.prices, "Orchard Blue": Decimal("13.50")}
)


def deduplicate_trips(runner_orders: DataFrame) -> DataFrame:
    """Drop exact duplicates from the raw dispatch feed and return the picked-up trips."""
    trips = clean_deliveries(runner_orders.distinct()).filter("picked_up")
    return trips.select("order_id", "runner_id", "distance_km")


def runner_settlements(trips: DataFrame, tariff: Tariff) -> DataFrame:
    """Return ``trips``, ``total_km`` and ``pay`` per runner. Null runner IDs form one group."""
    return _aggregate_trips(trips, "runner_id").withColumn(
        "pay", tariff.pay(col("total_km"))
    )


def order_settlements(
    lines: DataFrame, trips: DataFrame, names: DataFrame, tariff: Tariff
) -> DataFrame:
    """Return the billed amount, runner pay and margin for each order that has a trip.

    Pizzas with no price in the tariff are counted, but neither they nor their extras are billed.
    """
    charge = col("price") + size("extras") * lit(tariff.extra_fee)
    order_totals = (
        lines.join(_build_price_list(names, tariff), "pizza_id", "left")
        .groupBy("order_id")
        .agg(
            count("*").alias("pizzas"),
            count_if(col("price").isNull()).alias("unpriced_pizzas"),
            F.sum(charge).alias("billed"),
        )
    )
    settled = (
        _aggregate_trips(trips, "order_id")
        .join(order_totals, "order_id", "left")
        .select(
            "order_id",
            *(
                zeroifnull(column).alias(column)
                for column in ("pizzas", "unpriced_pizzas")
            ),
            zeroifnull("billed").cast("decimal(18,2)").alias("billed"),
            tariff.pay(col("total_km")).alias("runner_pay"),
        )
    )
    return settled.withColumn(
        "margin", (col("billed") - col("runner_pay")).cast(MONEY_TYPE)
    )


def unpriced_lines(
    lines: DataFrame, trips: DataFrame, names: DataFrame, tariff: Tariff
) -> DataFrame:
    """Return the order lines, raw or cleansed, that have a trip but no price in the tariff."""
    unpriced = skew_join(
        lines, _build_price_list(names, tariff), "pizza_id", how="left_anti"
    )
    return skew_join(
        unpriced, trips.select("order_id").distinct(), "order_id", how="left_semi"
    )


def _build_price_list(names: DataFrame, tariff: Tariff) -> DataFrame:
    price = lookup_value(col("pizza_name"), tariff.prices, None).cast("decimal(18,2)")
    return names.select("pizza_id", price.alias("price")).dropna()


def _aggregate_trips(trips: DataFrame, key: str) -> DataFrame:
    total_km = zeroifnull(F.sum("distance_km")).cast("decimal(22,3)")
    return trips.groupBy(key).agg(count("*").alias("trips"), total_km.alias("total_km"))
