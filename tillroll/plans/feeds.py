"""Access to the tables in a data directory, under the names the operators use."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleansing, loyalty
from tillroll.operators.loyalty import STANDARD_SCHEME, PointsScheme
from tillroll.sources.inputs import read_input


def _raw_table_property(table_name: str) -> cached_property:
    return cached_property(
        lambda feeds: read_input(feeds.spark, feeds.data_dir, table_name)
    )


class Feeds:
    """Raw and derived tables as lazy DataFrames, each loaded and validated on first access."""

    def __init__(
        self, spark: SparkSession, data_dir: str, scheme: PointsScheme = STANDARD_SCHEME
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.scheme = scheme

    purchases = _raw_table_property("purchases")
    menu = _raw_table_property("menu")
    members = _raw_table_property("loyalty_members")
    customer_orders = _raw_table_property("customer_orders")
    runner_orders = _raw_table_property("runner_orders")
    runners = _raw_table_property("runners")
    ratings = _raw_table_property("rating_feed")
    names = _raw_table_property("pizza_names")
    recipes = _raw_table_property("pizza_recipes")
    toppings = _raw_table_property("pizza_toppings")
    weekly_sales = _raw_table_property("weekly_sales")
    seqs = _raw_table_property("seq_values")
    edits = _raw_table_property("seq_edits")

    @cached_property
    def priced_purchases(self) -> DataFrame:
        return loyalty.priced_purchases(self.purchases, self.menu, self.scheme)

    @cached_property
    def visits(self) -> DataFrame:
        return loyalty.aggregate_daily_visits(self.priced_purchases)

    @cached_property
    def units(self) -> DataFrame:
        return loyalty.count_purchase_units(self.purchases, self.menu)

    @cached_property
    def lines(self) -> DataFrame:
        return cleansing.clean_order_lines(self.customer_orders)

    @cached_property
    def deliveries(self) -> DataFrame:
        return cleansing.clean_deliveries(self.runner_orders)

    @cached_property
    def sales(self) -> DataFrame:
        return cleansing.clean_weekly_sales(self.weekly_sales)
