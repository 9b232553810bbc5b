"""Small edge-case tables with nulls, duplicate rows, duplicate keys, ties, extreme values and one hot key.

All names, addresses and malformed lines are synthetic.
"""

from __future__ import annotations

from datetime import date, timedelta
from functools import cache
from random import Random

from shoptally.config import EVENT_TYPES, REPORT_TIME, utc
from tests.rows import customer, event, event_id, line, order, payload, product, receipt

_NAMES = [None, "", " aNNa-lena ", "JOSÉ  maría", "o'neil\t", "иван", "李", "-x-"]
_COUNTRIES = [None, "", "USA", " usa ", "UK", "Perú"]
_SEGMENTS = [None, "", "standard", " Premium", "enterprise", "vip"]
_CUSTOMER_IDS = [None, -3, *[1] * 12, *range(2, 26)]
_PRODUCT_IDS = [None, *[101] * 5, *range(102, 116)]
_AMOUNTS = [
    None,
    -5,
    0,
    0.01,
    25,
    75,
    99.99,
    100,
    125,
    175,
    300,
    500,
    1000,
    9999.99,
    99_999_999.99,
]
_ORDER_DAYS = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 4, 2),
    date(2024, 6, 1),
    date(2024, 6, 30),
]


@cache
def odd_tables() -> dict[str, list[dict]]:
    rng = Random(7)
    return {
        "raw_customers": _add_duplicates(_generate_customers(rng)),
        "raw_orders": _add_duplicates(_orders(rng)),
        "raw_order_items": _add_duplicates(_generate_order_items(rng)),
        "raw_products": _add_duplicates(_generate_products(rng)),
        "customer_extracts": _generate_customer_extracts(rng),
        "order_csv_lines": _generate_csv_lines(rng),
        "raw_events": _generate_events(rng),
        "event_payloads": _generate_payloads(rng),
        "model_runs": _add_duplicates(_generate_model_runs(rng)),
    }


def _add_duplicates(rows: list[dict]) -> list[dict]:
    return rows + rows[::9]


def _generate_customers(rng: Random) -> list[dict]:
    choice = rng.choice
    return [
        customer(
            customer_id,
            first_name=choice(_NAMES),
            last_name=choice(_NAMES),
            email=choice(
                [None, "nobody", "@", "a@example.com\n", *[" Ada@Example.com "] * 12]
            ),
            signup_date=choice(
                [
                    None,
                    date(2019, 1, 1),
                    date(2030, 1, 1),
                    *[date(2021, 5, 5), date(2023, 1, 31)] * 6,
                ]
            ),
            country=choice(_COUNTRIES),
            customer_segment=choice(_SEGMENTS),
        )
        for customer_id in [None, None, -3, 1, 2, 2, *range(1, 23), 40, 41]
    ]


def _orders(rng: Random) -> list[dict]:
    choice, rows = rng.choice, []
    for index in range(400):
        day = (
            date(2021, 11, 1) + timedelta(days=rng.randrange(970))
            if index % 4
            else choice(_ORDER_DAYS)
        )
        loaded_at = utc(day.year, day.month, day.day, 2) + timedelta(
            days=choice([0, 0, 0, 1, 9, 200])
        )
        rows.append(
            order(
                choice([None, 7, 7, 7, index // 2, *[index] * 6]),
                choice(_CUSTOMER_IDS),
                order_date=choice([None, date(1970, 1, 1), *[day] * 20]),
                order_status=choice(
                    [
                        None,
                        "",
                        "lost",
                        " Completed ",
                        "cancelled",
                        "RETURNED",
                        *["completed"] * 6,
                    ]
                ),
                payment_method=choice([None, "xx", "cc", " PP", "db", "bc"]),
                order_total=choice(_AMOUNTS),
                shipping_cost=choice([None, 0, 0, 0, 4.99, 200, -1]),
                loaded_at=min(loaded_at, REPORT_TIME),
            )
        )
    return [*rows, order(900, 41, order_date=date(2024, 9, 1), order_total=20_000)]


def _generate_order_items(rng: Random) -> list[dict]:
    choice = rng.choice
    return [
        line(
            choice([None, 7, 7, 7, *[index // 3] * 6]),
            choice([*_PRODUCT_IDS, 999]),
            choice([None, -1, 0, 1, 1, 2, 250]),
        )
        for index in range(1000)
    ]


def _generate_products(rng: Random) -> list[dict]:
    choice = rng.choice
    random_products = [
        product(
            product_id,
            product_name=choice([None, "", *[" Lamp "] * 8]),
            category=choice([None, "", "Garden", " GARDEN ", "Électronique"]),
            unit_price=choice(_AMOUNTS[:-1]),
            cost=choice(_AMOUNTS[:-1]),
        )
        for product_id in [None, 101, 103, *range(103, 108), *range(109, 116)]
    ]
    return [
        product(101),
        product(102, cost=None),
        product(107),
        product(120, cost=-99_999_999.99),
        *random_products,
    ]


def _generate_customer_extracts(rng: Random) -> list[dict]:
    choice = rng.choice
    return [
        {
            "record_id": record_id,
            "extract_date": choice(
                [date(2022, 1, 1), date(2023, 7, 1), date(2024, 1, 1), date(2024, 7, 1)]
            ),
            "customer_id": choice(_CUSTOMER_IDS),
            "email": choice([None, "ada@example.com"]),
            "country": choice(_COUNTRIES),
            "customer_segment": choice(_SEGMENTS),
            "updated_at": choice(
                [
                    None,
                    *(
                        utc(year, month, 1)
                        for year in (2022, 2023, 2024)
                        for month in (1, 6)
                    ),
                ]
            ),
        }
        for record_id in range(150)
    ]


def _generate_csv_lines(rng: Random) -> list[dict]:
    valid_fields = ["1", "2", "2024-02-29", "completed", "cc", "10.5", "0"]
    edge_cases = [
        "",
        '""',
        '"7"',
        "-3",
        " 1",
        "9" * 19,
        "2023-02-29",
        '"a,""b"""',
        'a"b',
        '"open',
        "1.234",
        "1e2",
        "a,b",
    ]
    rows = []
    for line_id in range(150):
        fields = [
            rng.choice(edge_cases) if rng.random() < 0.15 else field
            for field in valid_fields
        ]
        text = ",".join(fields[: rng.choice([0, 6, *[7] * 10])])
        file_index, line_index = divmod(line_id, 50)
        rows.append(
            {
                "line_id": line_id,
                "file_name": f"{file_index}.csv",
                "line_no": line_index + 1,
                "line_text": text,
            }
        )
    return rows


def _generate_events(rng: Random) -> list[dict]:
    choice, rows = rng.choice, []
    start_times = [
        utc(2024, 5, 31, 23),
        utc(2024, 6, 10, 12),
        utc(2024, 6, 17, 22),
        utc(2024, 6, 25),
        utc(2024, 6, 30, 23),
    ]
    invalid_times = [
        None,
        utc(1969, 12, 31, 23, 59, 59),
        utc(1970, 1, 1),
        utc(2031, 1, 1),
    ]
    for ingest_id in rng.sample(range(-20, 880), 900):
        session_id = choice(
            [None, "", *["hot"] * 20, *(f"s{index}" for index in range(40))]
        )
        start_time = (
            start_times[int(session_id[1:]) % len(start_times)]
            if session_id and session_id != "hot"
            else choice(start_times)
        )
        event_time = start_time + timedelta(
            minutes=choice([0, 0, 1, 15, 30, 60, 95, 180]),
            microseconds=choice([0, 0, 1]),
        )
        user_id = (
            "user_1" if session_id == "hot" else f"user_{(session_id or 's0')[1:]}"
        )
        rows.append(
            event(
                abs(ingest_id),
                choice(
                    [
                        None,
                        "",
                        " Click",
                        "swipe",
                        *EVENT_TYPES,
                        *["page_view", "add_to_cart", "purchase"] * 4,
                    ]
                ),
                event_id=choice(
                    [
                        None,
                        "",
                        "x",
                        "X",
                        *[event_id(1)] * 6,
                        *[event_id(abs(ingest_id))] * 9,
                    ]
                ),
                event_time=choice([*invalid_times, *[event_time] * 80]),
                user_id=choice(
                    [*[None] * 9, "", f"user_{rng.randrange(40)}", *[user_id] * 50]
                ),
                session_id=session_id,
                page_url=choice(
                    [None, "", "/", "/?q=a#b", "/cart#top?x", "/p/1", "/p/2", "/é"]
                ),
                device_type=choice([None, "", "mobile", " Desktop ", "tablet", "tv"]),
                country=choice([None, "", "US", "us", "USA", "DE"]),
                product_id=choice(
                    [
                        None,
                        "",
                        "prod_101",
                        "prod_101",
                        "prod_103",
                        "prod_0107",
                        "prod_999",
                    ]
                ),
                category=choice([None, "", "garden", "toys"]),
                price=choice(_AMOUNTS),
                quantity=choice([None, -1, 0, 1, 1, 2, 250]),
                created_at=event_time + timedelta(hours=choice([0, 0, 0, 2, 3, 100])),
            )
            | {"ingest_id": ingest_id}
        )
    return rows + [
        row | {"ingest_id": 1000 + index} for index, row in enumerate(rows[::15])
    ]


def _generate_payloads(rng: Random) -> list[dict]:
    edge_cases = {
        "event_id": [
            None,
            "",
            17,
            event_id(1),
            event_id(1),
            event_id(0xABC).upper(),
            event_id(5) + "\n",
        ],
        "event_type": [None, "", "Click", "purchase", "purchase", "add_to_cart"],
        "timestamp": [
            *(
                None,
                "",
                1718020800,
                "2024-06-10",
                "2024-02-30T00:00:00Z",
                "2024-06-10T13:00:00Z",
            ),
            *(
                "2024-06-10T13:00:00.000001Z",
                "2024-06-10T01:30:00+02:00",
                "2024-06-08T23:59:59.5",
            ),
            "1970-01-01T00:00:00Z",
        ],
        "user_id": [None, "", 2, "user_2", 'say "é"'],
        "session_id": [None, "", "s2", "s3"],
        "country": [None, "", "de", "USA", "ÖS"],
        "ip_address": [None, "", "192.0.2.256", "192.0.2", "010.000.002.001"],
        "product_id": [None, "prod_102", "prod_103", 104],
        "price": [None, "", -1, "12.345", 0.005, "1e2", 1e9, True, {"amount": 1}],
        "quantity": [None, "3", -1, 1.5, 2**31],
        "extra": [{"price": -1}, [1, 2]],
    }
    rows = []
    for receipt_id in range(400):
        overrides = {
            name: rng.choice(values)
            for name, values in edge_cases.items()
            if rng.random() < 0.2
        }
        omitted_fields = [name for name in edge_cases if rng.random() < 0.02]
        row = payload(
            receipt_id,
            omitted_fields,
            **{"product_id": "prod_101", "price": 19.99, "quantity": 2, **overrides},
        )
        rows.append(
            row
            | {
                "batch_id": receipt_id % 70,
                "received_at": row["received_at"] + timedelta(hours=receipt_id // 20),
            }
        )
    invalid_bodies = [
        None,
        "",
        "null",
        "[]",
        "7",
        "{}",
        '{"event_id":',
        rows[0]["body"] + "x",
        rows[0]["body"] * 2,
        "{'a': 1}",
    ]
    return rows + [
        receipt(1000 + index, body) for index, body in enumerate(invalid_bodies)
    ]


def _generate_model_runs(rng: Random) -> list[dict]:
    choice, rows = rng.choice, []
    for _ in range(60):
        start_time = choice(
            [utc(2024, 1, 31, 23, 59, 59), utc(2024, 2, 1), utc(2024, 6, 30, 2)]
        )
        duration_seconds = choice([None, -5, 0, 0.25, 3600, 3601, 7201])
        rows.append(
            {
                "run_id": choice("abcdef"),
                "model_name": choice(["fct_orders", "Fct_Orders"]),
                "run_started_at": start_time,
                "run_completed_at": (
                    None
                    if duration_seconds is None
                    else start_time + timedelta(seconds=duration_seconds)
                ),
                "rows_affected": choice([None, 0, 500]),
                "status": choice(["completed", "completed", "failed", "running"]),
            }
        )
    return rows
