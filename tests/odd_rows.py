"""Small tables sampled from a few edge-case values to produce many nulls, ties and duplicates.

All data is synthetic, including the malformed text.
"""

from datetime import date, datetime, timedelta
from random import Random

from tests.support import Tables

MENU = [
    (1, "sushi", 8),
    (2, "soup", 5),
    (3, "soup", 3),
    (4, "Sushi", None),
    (5, None, 0),
    (6, "crème", 2_000_000_000),
    (7, "voucher", -5),
]
PIZZA_NAMES = [
    (1, "Meatlovers"),
    (2, "Vegetarian"),
    (3, "Vegetarian"),
    (4, None),
    (5, "meatlovers"),
    (6, "Bare"),
    (7, "No recipe"),
    (9, None),
    (10, "Nameless topping"),
]
PIZZA_RECIPES = [
    (1, "1, 2, 2, 6, 7"),
    (2, "3, 4, 1, 8"),
    (3, "4, 5, 2,7, 99, 9, 10"),
    (4, "1, 2"),
    (5, "1"),
    (6, None),
    (8, "2, 3"),
    (9, "3"),
    (10, "5"),
]
PIZZA_TOPPINGS = [
    (1, "Egg"),
    (2, "Egg Plant"),
    (3, "corn"),
    (4, "corn"),
    (5, None),
    (6, "1-Seed"),
    (7, "3-Seed"),
    (8, ""),
    (9, "ｚest"),
    (10, "🍕 dust"),
    (-1, "Échalote "),
]
TOPPING_LISTS = [
    None,
    None,
    "",
    "null",
    "NULL",
    " ",
    "1",
    "2",
    "5",
    "8",
    "03",
    "2,7",
    "9, ",
    ", ",
    "99",
]
TOPPING_LISTS += [
    "1, 2",
    "2, 1",
    "4, 3",
    "2, 2, 2",
    "6, 7",
    "10, 9, -1",
    "1, 2, 3, 4, 5, 6, 7, 8",
]
MEASURES = [
    None,
    "null",
    "",
    "0",
    "7",
    "6.2km",
    "18 min.",
    ".8 km",
    "-4km",
    "2,5 km",
    "1.2.0",
]
MEASURES += ["far", ".", "0.0004", "0.0005", "2.01", "120", "999999999.9995", "1000000"]
MEASURES += ["٣", "1e3"]
BAD_PICKUPS = [
    None,
    "null",
    "NULL",
    "",
    "pending",
    "2021-02-30 18:05:00",
    "2021-03-14T02:30:00",
]
BAD_PICKUPS += [
    "2021-3-14 02:30:00",
    "2021-03-14 02:30:00\n",
    "2021-03-14 24:00:00",
    "2021-03-14",
]
WEEK_DATES = [
    None,
    "",
    "null",
    "31/2/20",
    "29/2/20",
    "29/2/19",
    "1/1/70",
    "31/12/69",
    "31/12/18",
]
WEEK_DATES += [
    "28/12/20",
    "6/1/2020",
    " 6/1/20",
    "6/1/20\n",
    "06/01/20",
    "7/1/19",
    "0/1/20",
]


def make_edge_case_tables(seed: int = 0) -> Tables:
    rng = Random(seed)
    return (
        _make_loyalty_tables(rng)
        | _make_delivery_tables(rng)
        | _make_sales_tables(rng)
        | _make_sequence_tables(rng)
    )


def _generate_rows(rng: Random, count: int, *columns: list) -> list[tuple]:
    """Generate ``count`` random rows, then append duplicates of 10% of them."""
    rows = [tuple(map(rng.choice, columns)) for _ in range(count)]
    return rows + rng.sample(rows, count // 10)


def _make_loyalty_tables(rng: Random) -> dict:
    customer_ids = [
        "",
        "a",
        "A",
        "A ",
        *(f"K{n}" for n in range(20)),
        "k1",
        " K1 ",
        "k19",
    ]
    join_date = date(2021, 1, 25)
    order_dates = [
        None,
        *(
            join_date + timedelta(n)
            for n in (-29, -28, -1, 0, 1, 6, 7, 27, 28, 40, 365)
        ),
    ]
    return {
        "menu": MENU,
        "purchases": _generate_rows(
            rng, 250, [None, *customer_ids], order_dates, [None, 99, *range(1, 8)]
        ),
        "loyalty_members": [
            (
                customer_id,
                rng.choice([join_date, join_date, join_date, None, date(2020, 12, 31)]),
            )
            for customer_id in [*customer_ids[:18], "idle"]
        ],
    }


def _make_delivery_tables(rng: Random) -> dict:
    # Two of these dates are daylight saving time (DST) transitions in New York.
    base_times = [
        datetime(2021, 3, 14),
        datetime(2021, 4, 4, 23),
        datetime(2021, 11, 7),
    ]
    times = [
        base_time + timedelta(minutes=n)
        for base_time in base_times
        for n in (30, 90, 150, 270, 391)
    ]
    times += [
        datetime(1500, 3, 1),
        datetime(1969, 12, 31, 23, 30),
        datetime(9999, 12, 1),
    ]
    order_times = [
        None,
        *times,
        *(time - timedelta(microseconds=300_000) for time in times[::2]),
    ]
    pickup_times = [*BAD_PICKUPS, *map(str, times * 2)]
    cancellations = [None, None, "", "null", "NULL", " ", "cancelled"]
    runner_ids = [None, 1, 2, 3, 4, 5, 99]
    comments = [None, "", "ok", "two\nlines ", "ｚ", "🍕"]
    rated_order_ids = [None, *range(0, 60, 2)]
    return {
        "pizza_names": PIZZA_NAMES,
        "pizza_recipes": PIZZA_RECIPES,
        "pizza_toppings": PIZZA_TOPPINGS,
        "customer_orders": _generate_rows(
            rng,
            400,
            [*range(50), *[10] * 25],
            [None, *range(8)],
            [None, 1, 1, 2, 2, 3, *range(1, 12)],
            TOPPING_LISTS,
            TOPPING_LISTS,
            order_times,
        ),
        "runner_orders": _generate_rows(
            rng,
            150,
            [*range(5, 60), *[10] * 20],
            runner_ids,
            pickup_times,
            MEASURES,
            MEASURES,
            cancellations,
        ),
        "runners": [
            (1, date(2021, 1, 1)),
            (2, date(2021, 1, 7)),
            (3, date(2020, 1, 8)),
            (4, date(2020, 12, 31)),
            (5, None),
            (6, date(2021, 1, 8)),
        ],
        "rating_feed": [
            *_generate_rows(
                rng,
                100,
                rated_order_ids,
                [None, 1, 2, 3, 4, 5],
                comments,
                [None, *times[::4]],
            ),
            *_generate_rows(
                rng, 5, rated_order_ids, [0, 6, -1], comments, [None, times[0]]
            ),
        ],
    }


def _make_sales_tables(rng: Random) -> dict:
    mondays = [date(2019, 9, 2) + timedelta(weeks=n) for n in range(0, 70, 2)]
    rows = _generate_rows(
        rng,
        250,
        [*WEEK_DATES, *(f"{day.day}/{day.month}/{day:%y}" for day in mondays)],
        [None, "North", "north", "South"],
        [None, "Retail", "Retail", "Retail ", "Shopify"],
        [None, "null", "", "C1", "C2", "F3", "F4", "X4", "c2", "F3 ", "C", "1"],
        [None, "Returning"],
        [None, 0, 1, 8, 200, -200],
        [None, 0, 1, 201, -201, 5_000_000_000],
    )
    return {"weekly_sales": rows}


def _make_sequence_tables(rng: Random) -> dict:
    values = [*range(-3, 12), 2**22, 2**44 - 1, -(2**44), 2**55, -(2**55)]
    positions = {seq_id: range(seq_id) for seq_id in range(1, 9)}
    positions |= {-1: range(120), 20: [0, 1, 2, 4, 5], 21: [3], 22: [-2, 3, 10]}
    rows = [
        (seq, pos, rng.choice(values)) for seq in positions for pos in positions[seq]
    ]
    rng.shuffle(rows)
    edits = [
        (1, 0, 9),
        (2, 2, 9),
        (3, -1, 9),
        (4, None, 9),
        (5, 4, None),
        (6, 2**40, 9),
    ]
    edits += [(-1, 60, 0), (20, 3, 9), (22, -2, 9), (99, 0, 9)]
    return {"seq_values": rows, "seq_edits": edits}
