"""Declared schemas of the raw tables. Timestamps are local wall-clock times."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_INT = IntegerType()
_LONG = LongType()
_TEXT = StringType()
_DATE, _TIME = DateType(), TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS: dict[str, StructType] = {
    # One row per unit purchased; identical rows represent separate units.
    "purchases": _schema(customer_id=_TEXT, order_date=_DATE, product_id=_LONG),
    # One row per product_id.
    "menu": _schema(product_id=_LONG, product_name=_TEXT, price=_INT),
    # One row per customer_id.
    "loyalty_members": _schema(customer_id=_TEXT, join_date=_DATE),
    # One row (order line) per pizza ordered; identical rows represent separate pizzas.
    "customer_orders": _schema(
        order_id=_LONG,
        customer_id=_LONG,
        pizza_id=_LONG,
        exclusions=_TEXT,
        extras=_TEXT,
        order_time=_TIME,
    ),
    # The dispatch feed: usually, but not always, one row per order.
    "runner_orders": _schema(
        order_id=_LONG,
        runner_id=_LONG,
        pickup_time=_TEXT,
        distance=_TEXT,
        duration=_TEXT,
        cancellation=_TEXT,
    ),
    # One row per runner_id.
    "runners": _schema(runner_id=_LONG, registration_date=_DATE),
    # Ratings as submitted, before range validation.
    "rating_feed": _schema(
        order_id=_LONG, rating=_INT, comment=_TEXT, rating_time=_TIME
    ),
    # Both tables have one row per pizza_id.
    "pizza_names": _schema(pizza_id=_LONG, pizza_name=_TEXT),
    "pizza_recipes": _schema(pizza_id=_LONG, toppings=_TEXT),
    # One row per topping_id.
    "pizza_toppings": _schema(topping_id=_LONG, topping_name=_TEXT),
    # Usually one row per week, region, platform, segment and customer type.
    "weekly_sales": _schema(
        week_date=_TEXT,
        region=_TEXT,
        platform=_TEXT,
        segment=_TEXT,
        customer_type=_TEXT,
        transactions=_LONG,
        sales=_LONG,
    ),
    # One row per seq_id and pos; no column contains nulls.
    "seq_values": _schema(seq_id=_LONG, pos=_LONG, value=_LONG),
    # At most one row per seq_id: the index to delete or insert at, and the element to insert.
    "seq_edits": _schema(seq_id=_LONG, idx=_LONG, element=_LONG),
}
