"""Revenue, runner pay and profit of the delivery service.

Lines are priced and aggregated per order before the join to trips, so each trip is paid once
regardless of how many pizzas it carries.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, zeroifnull

from tillroll.functions.numbers import lookup_value
from tillroll.operators.relational import select_with_pushdown_barrier

MONEY_TYPE = "decimal(28,5)"


@dataclass(frozen=True)
class Tariff:
    """List prices by pizza name (0 for unlisted names), the fee per extra and the pay per km."""

    prices: Mapping[str, int | Decimal] = field(
        default_factory=lambda: {"Meatlovers": 12, "Vegetarian": 10}
    )
    extra_fee: int | Decimal = 1
    per_km: Decimal = Decimal("0.30")

    def pay(self, distance_km: Column) -> Column:
        """Return the runner pay for ``distance_km``."""
        return (distance_km * lit(self.per_km)).cast(MONEY_TYPE)


STANDARD_TARIFF = Tariff()


def compute_financial_totals(
    lines: DataFrame,
    deliveries: DataFrame,
    pizza_names: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return one row of totals over all pickups of known pizzas, for the financial reports.

    ``list_price`` and ``extra_fees`` are revenue; ``runner_pay`` is cost.
    """
    trips = _aggregate_trips(deliveries.filter("picked_up"))
    return aggregate_financial_totals(
        trips.join(_compute_order_prices(lines, pizza_names, tariff), "order_id"),
        tariff,
    )


def price_orders(
    dispatched_lines: DataFrame,
    pizza_names: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Aggregate dispatched line counts by ``pizza_id`` into per-order pizzas, prices and pickups."""
    price = lookup_value(col("pizza_name"), tariff.prices, 0).alias("price")
    price_lookup = pizza_names.select(
        "pizza_id", price, lit(tariff.extra_fee).alias("fee")
    )
    return (
        dispatched_lines.join(price_lookup, "pizza_id", "left")
        .groupBy("order_id")
        .agg(
            F.sum("lines").alias("pizzas"),
            F.sum(col("price") * col("lines")).alias("list_price"),
            F.sum(col("fee") * col("n_extras")).alias("extra_fees"),
            F.max("picked_up").alias("trips"),
            F.max("picked_up_km").alias("km"),
        )
    )


def aggregate_financial_totals(
    orders: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Derive :func:`compute_financial_totals` from the output of :func:`price_orders`."""
    return orders.filter((col("trips") > 0) & col("list_price").isNotNull()).agg(
        F.sum(col("list_price") * col("trips")).alias("list_price"),
        F.sum(col("extra_fees") * col("trips")).alias("extra_fees"),
        tariff.pay(F.sum("km")).alias("runner_pay"),
    )


def base_revenue(totals: DataFrame) -> DataFrame:
    """Return revenue at list prices, from the output of :func:`compute_financial_totals`."""
    return totals.select(col("list_price").alias("total_revenue"))


def revenue_with_extras(totals: DataFrame) -> DataFrame:
    """Return revenue including a fee for every listed extra, even unrecognized ones.

    ``totals`` is the output of :func:`compute_financial_totals`.
    """
    return totals.select((col("list_price") + col("extra_fees")).alias("total_revenue"))


def delivery_profit(totals: DataFrame) -> DataFrame:
    """Return list-price revenue, runner pay and profit, from :func:`compute_financial_totals`."""
    return totals.select(
        col("list_price").alias("total_revenue"),
        col("runner_pay").alias("total_runner_payment"),
        (col("list_price") - col("runner_pay")).cast(MONEY_TYPE).alias("profit"),
    )


def daily_delivery_profit(
    lines: DataFrame,
    deliveries: DataFrame,
    pizza_names: DataFrame,
    tariff: Tariff = STANDARD_TARIFF,
) -> DataFrame:
    """Return daily and cumulative profit by pickup date, including fees for extras."""
    trips = _aggregate_trips(
        deliveries, col("pickup_time").cast("date").alias("pickup_date")
    )
    order_revenue = col("list_price") + col("extra_fees")
    # This unpartitioned window is safe: it has one row per calendar day, regardless of feed size.
    cumulative_window = Window.orderBy("pickup_date")
    return (
        select_with_pushdown_barrier(trips, "*")
        .dropna(subset=["pickup_date"])
        .join(_compute_order_prices(lines, pizza_names, tariff), "order_id")
        .groupBy("pickup_date")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(order_revenue * col("trips")).alias("revenue"),
            tariff.pay(zeroifnull(F.sum("km"))).alias("runner_payment"),
        )
        .withColumn("profit", (col("revenue") - col("runner_payment")).cast(MONEY_TYPE))
        .withColumn(
            "cumulative_profit",
            F.sum("profit").over(cumulative_window).cast(MONEY_TYPE),
        )
    )


def _compute_order_prices(
    lines: DataFrame, pizza_names: DataFrame, tariff: Tariff
) -> DataFrame:
    """Sum list prices and extra fees per order, dropping lines with no match in ``pizza_names``."""
    price = lookup_value(col("pizza_name"), tariff.prices, 0)
    return (
        lines.join(pizza_names.select("pizza_id", price.alias("price")), "pizza_id")
        .groupBy("order_id")
        .agg(
            F.sum("price").alias("list_price"),
            (F.sum(size("extras")) * tariff.extra_fee).alias("extra_fees"),
        )
    )


def _aggregate_trips(deliveries: DataFrame, *group_cols: Column) -> DataFrame:
    return deliveries.groupBy("order_id", *group_cols).agg(
        count("*").alias("trips"), F.sum("distance_km").alias("km")
    )
