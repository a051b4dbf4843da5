"""A small synthetic marketplace dataset covering edge cases. The CSV text is deliberately corrupted."""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starmart.sources.feeds import FEEDS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
}

EXPORT_COLUMNS = {
    **{
        f"raw_{feed}": {**spec.columns, "_loaded_at": "timestamp"}
        for feed, spec in FEEDS.items()
    },
    "order_extracts": {**FEEDS["orders"].columns, "extracted_at": "timestamp"},
    "landing_lines": {
        "arrived_at": "timestamp",
        "feed": "string",
        "file_no": "bigint",
        "line_no": "bigint",
        "line_text": "string",
    },
    "upload_lines": {
        "arrived_at": "timestamp",
        "upload": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}

LOADED_AT = datetime(2024, 12, 3, 3)

# Two extracts fall on the same day, one has fractional seconds, and some days have no extract.
EXTRACT_TIMES = [
    datetime(2024, 12, 4, 3),
    datetime(2024, 12, 6, 3),
    datetime(2024, 12, 6, 15, 0, 0, 250_000),
    datetime(2024, 12, 9, 3),
]
COMPLETE_DELIVERIES = [
    datetime(2024, 12, 4, 3),
    datetime(2024, 12, 6, 3, 0, 0, 500_000),
]
FAULTY_DELIVERY = datetime(2024, 12, 5, 3)
DELIVERY_WITHOUT_ORDERS = datetime(2024, 12, 7, 3)

STATUSES = [
    "created",
    "shipped",
    "delivered",
    "delivered",
    "DELIVERED",
    "canceled",
    "unavailable",
    "",
]
CITIES = [
    "são bento",
    "sa\u0303o bento",
    " SAO BENTO ",
    "vila açu",
    "vila acu",
    "\uffee",
    "😀",
    "",
]
CATEGORIES = ["casa", "casa ", "Casa", "jogos", "livros", "pets"]
MESSAGES = [
    "",
    " ",
    "null",
    'disse "não", e\nsaiu',
    "a,b\\",
    "ótimo 😀",
    "fim\n",
    "\n\nnão chegou " * 400,
]

CLEAN_DELIVERY = {
    "orders": (
        "o1",
        "c1",
        "delivered",
        *(datetime(2024, 1, day) for day in range(1, 6)),
    ),
    "customers": ("c1", "b1", 1001, "vila nova", "SP"),
    "order_items": ("o1", 1, "p1", "s1", datetime(2024, 1, 3), 10.0, 2.5),
    "products": ("p1", "casa", 10, 100, 1, 500.0, 10, 20, 30),
    "sellers": ("s1", 1001, "vila nova", "SP"),
    "order_payments": ("o1", 1, "voucher", 1, 12.5),
    "order_reviews": (
        "a" * 32,
        "o1",
        5,
        None,
        "bom,\nmuito bom",
        datetime(2024, 1, 6),
        datetime(2024, 1, 7),
    ),
    "geolocation": (1001, -23.5, -46.6, "vila nova", "SP"),
    "product_category_translation": ("casa", "home"),
}


def write_exports(folder: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every export as Parquet, empty if missing from ``tables``. Short rows are padded with nulls."""
    folder.mkdir(exist_ok=True)
    for name, columns in EXPORT_COLUMNS.items():
        schema = pa.schema(
            [(column, ARROW_TYPES[dtype]) for column, dtype in columns.items()]
        )
        rows = [dict(zip(columns, row, strict=False)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_exports(folder: str) -> dict[str, list[tuple]]:
    """Read the rows of every export in the format accepted by :func:`write_exports`."""
    tables = {
        name: pq.read_table(f"{folder}/{name}.parquet") for name in EXPORT_COLUMNS
    }
    return {
        name: [tuple(row.values()) for row in table.to_pylist()]
        for name, table in tables.items()
    }


def csv_line(values: Sequence[object], quote_all: bool = False) -> str:
    """Format values as a well-formed CSV record."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if quote_all or set(text) & set('",\n')
            else text
        )

    return ",".join(map(format_field, values))


def write_feed(path: Path, feed: str, rows: Sequence[tuple] | None = None) -> None:
    """Write a well-formed CSV file for a feed, defaulting to its row in ``CLEAN_DELIVERY``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = map(
        csv_line,
        [FEEDS[feed].names, *([CLEAN_DELIVERY[feed]] if rows is None else rows)],
    )
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


class _RowGenerator:
    """Generates rows from low-cardinality values to produce duplicate keys, orphaned foreign keys and tied measures."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def key(self, prefix: str, cardinality: int) -> str:
        """Generate a skewed key. The first key for each prefix gets about a quarter of the rows."""
        return f"{prefix}{0 if self.random.random() < 0.25 else self.random.randrange(cardinality)}"

    def time(self, start: datetime, days: int) -> datetime:
        return start + timedelta(
            days=self.random.randrange(days), minutes=self.pick([0, 0, 1, 720, 1439])
        )

    def money(self) -> float:
        return self.pick(
            [0.0, -0.0, -12.5, 0.125, 10.0, 10.0, 19.99, 33.33, 250.0, 1e-05]
        )

    def address(self) -> tuple:
        return (
            self.random.randrange(14),
            self.pick(CITIES),
            self.pick(["SP", "SP", "sp ", "RJ"]),
        )

    def order(self) -> tuple:
        order_date = datetime(2024, 7, 1) + timedelta(days=self.random.randrange(155))
        timestamps = [
            self.time(order_date + timedelta(days=offset), days)
            for offset, days in ((0, 1), (0, 2), (1, 3), (-1, 22))
        ]
        order_id = f"o{self.random.randrange(70)}"
        return (
            order_id,
            self.key("c", 40),
            self.pick(STATUSES),
            *timestamps,
            order_date + timedelta(days=9),
        )

    def row_makers(self) -> dict[str, Callable[[], tuple]]:
        pick = self.pick
        key = self.key
        randrange = self.random.randrange
        shipping_start = datetime(2024, 12, 3, 3)
        review_start = datetime(2024, 7, 1)
        return {
            "orders": self.order,
            "customers": lambda: (f"c{randrange(36)}", key("b", 15), *self.address()),
            "order_items": lambda: (
                *(key("o", 75), randrange(4), key("p", 24), key("s", 10)),
                *(self.time(shipping_start, 8), self.money(), self.money()),
            ),
            "products": lambda: (
                *(
                    f"p{randrange(22)}",
                    pick(CATEGORIES),
                    randrange(60),
                    randrange(900),
                    randrange(3),
                ),
                *(pick([0.0, -0.0, 150.0, 900.5]), randrange(-1, 40), 10, 20),
            ),
            "sellers": lambda: (f"s{randrange(9)}", *self.address()),
            "order_payments": lambda: (
                *(
                    key("o", 75),
                    randrange(3),
                    pick(["voucher", "credit_card", "Credit_Card"]),
                    randrange(5),
                ),
                self.money(),
            ),
            "order_reviews": lambda: (
                *(
                    f"{randrange(50):032x}",
                    key("o", 75),
                    randrange(6),
                    pick([None, "Ruim", ""]),
                    pick(MESSAGES),
                ),
                *(self.time(review_start, 150), self.time(review_start, 150)),
            ),
            "geolocation": lambda: (
                (zip_prefix := randrange(12)),
                *(
                    -0.4 * zip_prefix - pick([0, 0.125]),
                    pick([0.0, -0.0, 0.25]) * zip_prefix**2,
                ),
                *self.address()[1:],
            ),
            "product_category_translation": lambda: (
                pick(CATEGORIES[:-1]),
                pick(["home", "games", "books"]),
            ),
        }

    def spoil(self, rows: Sequence[tuple]) -> list[tuple]:
        """Return the rows shuffled, with random nulls, duplicates and one all-null row injected."""
        rows = [
            tuple(None if self.random.random() < 0.06 else value for value in row)
            for row in rows
        ]
        rows += [*self.random.sample(rows, len(rows) // 8), (None,) * len(rows[0])]
        self.random.shuffle(rows)
        return rows

    def rows(self, feed: str, count: int) -> list[tuple]:
        return self.spoil([self.row_makers()[feed]() for _ in range(count)])

    def extracts(self, orders: Sequence[tuple]) -> list[tuple]:
        """Generate order extracts with tracked and untracked column changes, reverted values, gaps and conflicting rows."""
        current_orders = {
            order[0]: list(order)
            for order in [*orders[:40], *(self.order() for _ in range(10))]
        }
        rows = []
        for extracted_at in EXTRACT_TIMES:
            for order in self.random.sample(list(current_orders.values()), 18):
                column_index = self.pick([2, 2, 6, 7])
                order[column_index] = self.pick(
                    STATUSES
                    if column_index == 2
                    else [None, extracted_at, extracted_at + timedelta(days=1)]
                )
            extracted_orders = [
                tuple(order)
                for order in current_orders.values()
                if self.random.random() < 0.85
            ]
            rows += [
                (*row, extracted_at)
                for row in self.spoil([*extracted_orders, self.order(), self.order()])
            ]
        return rows

    def file_lines(self, feed: str, extra_faults: int = 0) -> list[str]:
        """Generate CSV lines with schema drift, optional quoting, LF or CRLF endings and a few malformed records."""
        columns = FEEDS[feed].names
        indices = list(range(len(columns)))
        if not FEEDS[feed].by_position:
            indices = self.pick(
                [
                    indices,
                    indices,
                    [0, *indices[:0:-1]],
                    indices[:-1],
                    [*indices, 1],
                    [*indices, len(columns)],
                ]
            )
        quote_all = self.random.random() < 0.3 and feed != "order_reviews"
        line_end = self.pick(["", "\r"])
        rows = [(*columns, "extra"), *((*row, "x") for row in self.rows(feed, 12))]
        header, *records = (
            csv_line([row[i] for i in indices], quote_all) for row in rows
        )

        record_id = "f" * 32
        commas = "," * (len(indices) - 1)
        bad_records = [
            f'{record_id},"open{commas[1:]}',
            f'{record_id}{commas}a"b',
            f"{record_id}{commas},",
            "",
            " ",
        ]
        bad_records += [
            ",".join([record_id, *[text] * len(commas)])
            for text in ("2023-02-29 00:00:00", " 7", "007", "1e3")
        ]
        records += [
            *self.random.sample(bad_records, 4),
            *[bad_records[1]] * extra_faults,
        ]
        self.random.shuffle(records)
        text = "\n".join([self.pick(["", "\ufeff"]) + header, *records])
        return [line + line_end for line in text.split("\n")]

    def landing_lines(self) -> list[tuple]:
        files = {
            (arrived_at, feed, 1): self.file_lines(feed)
            for arrived_at in COMPLETE_DELIVERIES
            for feed in FEEDS
        }
        files |= {
            (COMPLETE_DELIVERIES[0], "orders", 2): self.file_lines("orders"),
            (COMPLETE_DELIVERIES[0], "unknown", 1): ["a,b", "1,2"],
            (COMPLETE_DELIVERIES[1], "sellers", 1): self.file_lines("sellers")[:1],
            (FAULTY_DELIVERY, "orders", 0): self.file_lines("orders"),
            (FAULTY_DELIVERY, "products", 1): self.file_lines(
                "products", extra_faults=201
            ),
            (FAULTY_DELIVERY, "order_items", 1): self.file_lines(
                "order_items", extra_faults=150
            ),
            (FAULTY_DELIVERY, "order_items", 2): self.file_lines(
                "order_items", extra_faults=150
            ),
            (DELIVERY_WITHOUT_ORDERS, "products", 1): self.file_lines("products"),
            (DELIVERY_WITHOUT_ORDERS, "order_reviews", 1): self.file_lines(
                "order_reviews", extra_faults=201
            ),
        }
        return [
            (*file_key, line_no, line)
            for file_key, lines in files.items()
            for line_no, line in enumerate(lines, start=1)
        ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicate rows and keys, skewed keys, ties, non-finite numbers and edge-case text."""
    generator = _RowGenerator(seed)
    row_counts = {
        "order_items": 260,
        "geolocation": 150,
        "sellers": 12,
        "products": 40,
        "product_category_translation": 5,
    }
    raw = {feed: generator.rows(feed, row_counts.get(feed, 90)) for feed in FEEDS}
    raw["orders"] += [("o0", *generator.order()[1:]) for _ in range(6)]
    raw["order_items"] += [
        ("o1", 9, "p30", "s20", None, math.nan, 1.0),
        ("o99", 9, "p31", "s21", None, math.inf, 1.0),
    ]
    raw["order_payments"] += [("o2", 9, "gift", 1, math.nan)]
    raw["products"] += [
        ("p40", "casa", 1, 1, 1, math.nan, 1, 1, 1),
        ("p43", "casa", 1, 1, 1, math.inf, 1, 1, 1),
    ]
    raw["geolocation"] += [(11, math.nan, 1.0, "x", "SP"), (12, None, 1.0, None, None)]
    tables = {
        f"raw_{feed}": [(*row, LOADED_AT) for row in rows] for feed, rows in raw.items()
    }
    lines = generator.landing_lines()
    generator.random.shuffle(lines)
    return {
        **tables,
        "order_extracts": generator.extracts(raw["orders"]),
        "landing_lines": lines,
    }
