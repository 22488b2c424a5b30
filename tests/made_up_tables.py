"""Small synthetic test tables with many nulls, ties, duplicates, hot keys and malformed strings."""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tallyhouse.plans.listings.queries import REVIEW_SCORES
from tallyhouse.sources import schemas
from tests.helpers import make_arrow_table

# The last two values sort differently by code point than by UTF-16 code unit.
NAMES = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    'say "hi", \\n',
    "two\nlines",
    "#1",
    "Zoë",
    "\uff5e",
    "\U0001f600",
]

MONEY_TEXT = [
    None,
    "",
    "$12.45 ",
    "12.45",
    "$ 0.10",
    "$0.20",
    "-3",
    "0",
    "$4,20 ",
    "1e3",
    "5.",
    ".5",
    "7.125",
]

CORRUPT_JSON = ["", "no export", '[{"quantity": 1', "[] []", '{"quantity": 1}', "null"]


def write(output_dir: Path, tables: Mapping[str, Sequence]) -> str:
    """Write every table to ``output_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in schemas.SCHEMAS_BY_TABLE.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate edge-case rows, keyed by table name."""
    rng = random.Random(seed)
    generators = (
        _generate_flights,
        _generate_retail,
        _generate_restaurant,
        _generate_web_orders,
        _generate_people,
        _generate_listings,
        _candies,
        _generate_events,
    )
    return {
        name: rows for generate in generators for name, rows in generate(rng).items()
    }


def _add_skewed_duplicates(rng: random.Random, rows: list) -> list:
    """Duplicate a few rows once, repeat one row until it makes up about a third of the table, and shuffle."""
    rows = rows + rng.sample(rows, 10) + [rng.choice(rows)] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _day(rng: random.Random, lookback_days: int) -> date:
    return date(2025, 9, 30) - timedelta(days=rng.randrange(lookback_days))


def _randomly_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.1 else value


def _generate_flights(rng: random.Random) -> dict[str, list]:
    place_names = [*NAMES, "b", "c", "d"]
    codes = [
        {
            "code": f"{code_type}{index}",
            "code_type": code_type,
            "description": name,
            "city": name,
        }
        for code_type in ("airline", "airport", "cancellation")
        for index, name in enumerate([*place_names, "a"])
    ]

    def random_code(code_type: str) -> str | None:
        return _randomly_null(
            rng,
            f"{rng.choice([code_type] * 8 + ['airport', code_type.upper()])}{rng.randrange(18)}",
        )

    flights = []
    for flight_id in range(600):
        flight_date = _day(rng, rng.choice([8, 500]))
        flights.append(
            {
                "flight_id": flight_id,
                "flight_date": flight_date,
                "flight_month": flight_date.month,
                "day_of_week": flight_date.isoweekday(),
                "airline": random_code("airline"),
                "origin_airport": random_code("airport"),
                "departure_delay": rng.choice([None, -5.0, 0.0, 0.5, 30.0]),
                "cancelled": rng.choice([None, 0, 0, 1, 2]),
                "cancellation_reason": random_code("cancellation"),
            }
        )
    return {"flight_codes": codes, "flights": _add_skewed_duplicates(rng, flights)}


def _generate_retail(rng: random.Random) -> dict[str, list]:
    categories = [None, "Coffee", "coffee", "Bakery", "Italian"]
    products = [
        (
            product_id,
            rng.choice(NAMES),
            rng.choice(categories),
            rng.choice(MONEY_TEXT),
            rng.choice(MONEY_TEXT),
        )
        for product_id in range(30)
    ]
    locations = ["Mall", "Mall", "mall", "High Street", None]
    stores = [
        (store_id, rng.choice(NAMES), None, location, _day(rng, 999))
        for store_id, location in enumerate(locations)
    ]
    load_times = [
        datetime(2025, 7, 31, 23, 59, 59),
        datetime(2025, 8, 1),
        datetime(2025, 10, 31, 23),
    ]
    sales = [
        (
            rng.randrange(-50, 900),
            _randomly_null(rng, _day(rng, rng.choice([40, 420, 420]))),
            rng.choice([None, 0, 0, 0, 0, 1, 2, 3, 4, 99]),
            _randomly_null(rng, rng.randrange(32)),
            _randomly_null(rng, rng.randrange(-2, 5)),
            rng.choice(load_times),
        )
        for _ in range(1500)
    ]
    return {
        "products": products,
        "stores": stores,
        "store_sales": _add_skewed_duplicates(rng, sales),
    }


def _generate_restaurant(rng: random.Random) -> dict[str, list]:
    dates = [
        None,
        "",
        "3/7/25",
        "03/07/25",
        "12/31/69",
        "1/1/70",
        "2/29/00",
        "2/29/23",
        "1/2/2025",
        "1/2/25\n",
    ]
    times = [None, "", "NULL", "9:58:00 AM", "10:02:00 AM"]
    order_lines = [
        (
            line_id,
            rng.choice([0, rng.randrange(40), rng.randrange(99)]),
            rng.choice(dates),
            rng.choice(times),
            item_id,
        )
        for line_id, item_id in enumerate(
            _randomly_null(rng, rng.randrange(32)) for _ in range(500)
        )
    ]
    return {"order_details": rng.sample(order_lines, len(order_lines))}


def _generate_web_orders(rng: random.Random) -> dict[str, list]:
    def random_item() -> dict | None:
        product = {
            "product_price": rng.choice([None, 0.1, 21.5, 3]),
            "product_name": rng.choice(NAMES),
        }
        fields = [
            ("product", _randomly_null(rng, product)),
            ("quantity", rng.choice([None, -1, 0, 2])),
            ("gift", [{}]),
        ]
        return _randomly_null(rng, dict(rng.sample(fields, rng.choice([2, 3, 3]))))

    def random_items_json() -> str | None:
        if rng.random() < 0.15:
            return rng.choice([None, *CORRUPT_JSON])
        return json.dumps(
            [random_item() for _ in range(rng.randrange(4))],
            indent=rng.choice([None, 1]),
        )

    orders = [
        (
            rng.randrange(200),
            _randomly_null(rng, _day(rng, 200)),
            rng.choice([None, "Online", "online"]),
            random_items_json(),
        )
        for _ in range(300)
    ]
    promotions = [
        (
            f"P{index}",
            rng.choice(NAMES),
            _randomly_null(rng, start),
            _randomly_null(rng, start + timedelta(days=duration)),
        )
        for index, duration in enumerate([-3, 0, 0, 1, 5, 5, 31, 32, 33, 70, 3000, 9])
        for start in [_day(rng, 150)]
    ]
    return {
        "sales_orders": _add_skewed_duplicates(rng, orders),
        "promotions": promotions,
    }


def _generate_people(rng: random.Random) -> dict[str, list]:
    names = [*NAMES[2:], *(f"n{index}" for index in range(110))]
    members = [
        (
            member_id,
            name,
            rng.choice([None, "gone", name, *[names[0]] * 9, *rng.sample(names, 20)]),
            None,
            None,
        )
        for member_id, name in enumerate(names)
    ]
    viewings = [
        (
            viewing_id,
            rng.choice([0, _randomly_null(rng, rng.randrange(15)), rng.randrange(130)]),
            _randomly_null(rng, _day(rng, rng.choice([8, 45]))),
            rng.choice([*NAMES, "The Lanterns of Vesmora"]),
            rng.choice([None, 0, 1, 1, 2]),
        )
        for viewing_id in range(900)
    ]
    return {"members": members, "viewings": rng.sample(viewings, len(viewings))}


def _generate_listings(rng: random.Random) -> dict[str, list]:
    listings = [
        {
            "listing_id": listing_id,
            "listing_name": rng.choice(NAMES),
            "host_id": rng.choice([0, rng.randrange(2**40)]),
            "host_since": _randomly_null(
                rng, date(rng.choice([1969, 2012, 2014, 2015, 2016, 2020]), 6, 1)
            ),
            "neighbourhood": rng.choice(NAMES),
            "city": rng.choice(
                [None, "Paris", "Paris", "paris", "Oslo", f"town {listing_id % 20}"]
            ),
            "accommodates": _randomly_null(rng, rng.randrange(3)),
            "amenities": rng.choice(
                [
                    None,
                    '["a", "b',
                    "{}",
                    *[json.dumps(rng.choices(NAMES, k=4))] * 3,
                    "[]",
                ]
            ),
            "price": rng.choice([None, 0.0, 50.0, 100.0]),
            "maximum_nights": rng.choice([30, 2**31 - 1]),
            **{
                name: _randomly_null(rng, rng.choice([2, 9, 10, 10]))
                for name in REVIEW_SCORES
            },
        }
        for listing_id in range(400)
    ]
    return {"listings": listings}


def _candies(rng: random.Random) -> dict[str, list]:
    def random_flags() -> list[int | None]:
        return [
            _randomly_null(rng, rng.randrange(2)),
            *(int(rng.random() < weight / 20) for weight in range(8)),
        ]

    win_percents = [None, -1.0, 0.0, 50.0, 100.0, 999.0]
    candies = [
        (
            f"sweet {index}",
            *random_flags(),
            _randomly_null(rng, rng.random()),
            rng.random(),
            rng.choice(win_percents),
        )
        for index in range(300)
    ]
    return {"candies": candies}


def _generate_events(rng: random.Random) -> dict[str, list]:
    def make_tick(minute: int, value: float | None) -> tuple:
        timestamp = _randomly_null(
            rng, datetime(2025, 3, 30) + timedelta(minutes=minute)
        )
        return (
            rng.randrange(50),
            timestamp,
            rng.choice([None, "bid", "bid", "ask"] * 5 + ["rare"]),
            value,
        )

    ticks = [
        make_tick(rng.randrange(300), rng.choice([0.1, 0.2, 0.3, 1.005, -0.125]))
        for _ in range(1500)
    ]
    ticks += [
        make_tick(100, value)
        for value in (None, float("nan"), float("inf"), float("-inf"))
    ]
    return {"events": _add_skewed_duplicates(rng, ticks)}
