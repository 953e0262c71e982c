"""Synthetic edge-case data: ties, nulls, duplicates, unusual text and boundary values and times."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from quotelake.queries.inputs import AS_OF
from quotelake.sources import schemas
from quotelake.sources.feed import FEED_KEYS
from quotelake.sources.schemas import Table

MIDNIGHT = datetime(2025, 3, 31)
CUTOFF_BOUNDARY_TIMES = [
    MIDNIGHT - timedelta(days=days, microseconds=offset)
    for days in (30, 90, 180, 270)
    for offset in (0, 1)
]

IDS = ["hot", "Hot", "hot ", "", "é", "é", "￮", "😀", *(f"a{n}" for n in range(52))]
SYMBOLS = ["BTC", "btc", "", "Ｘ", "😀", "A\tB", *(f"S{n}" for n in range(70))]
NAMES = ["Coin", "coin", "", "Two\nlines", "100% 'sure'"]
PRICES = [
    "0",
    "0.00000001",
    "0.9",
    "1",
    "1",
    "1.05",
    "1.1",
    "2",
    "2.00005",
    "4",
    "51234.56789012",
]
MONEY = [
    None,
    "0",
    "0.01",
    "100000",
    "100000",
    "1000000",
    "2500000.55",
    "999999999999999.99",
]
CHANGES = [
    None,
    "0",
    "0.004",
    "-0.004",
    "3",
    "-3",
    "5",
    "5.004",
    "-5",
    "10",
    "10.004",
    "-10.005",
]
EXTREMES = {
    schemas.PRICE_TYPE: ["-3", "999999999999.99999999"],
    schemas.MONEY_TYPE: ["-5", "999999999999999999.99"],
    schemas.CHANGE_TYPE: ["-999999.9999", "999999.9999"],
}
NUMERIC_STRINGS = [
    "",
    " 2.5 ",
    "+.5",
    "-7.",
    "1e3",
    "25E-3",
    "0.123456785",
    "-0.00001",
    0,
    12,
    None,
]
INVALID_STRINGS = [
    "NaN",
    "Infinity",
    "1,204.5",
    "4%",
    "1.0",
    "1e18",
    "999999999999.999999995",
    "x" * 256,
]
BODIES = [
    None,
    "",
    "<html>",
    '{"data":[{"id"',
    "{}",
    '{"data":null}',
    '{"data":[]}',
    "[]",
    "7",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def time(self) -> datetime:
        days = self.pick([0, 0, 0, 1, 1, 7, *range(15)])
        if self.chance(0.04):
            days = self.pick([30, 31, 90, 180, 270])
        offset = timedelta(microseconds=self.pick([0, 0, -1, 1, 1_234_567_890]))
        return (
            MIDNIGHT
            - timedelta(days=days, hours=-self.pick([0, 6, 12, 18, 18, 21]))
            + offset
        )

    def asset_id(self) -> str:
        return (
            "hot" if self.chance(1 / 3) else self.pick(IDS[: self.pick([14, len(IDS)])])
        )

    def value(self, name: str, dtype: str):
        values_by_column = {
            "symbol": SYMBOLS[:8],
            "name": NAMES[:2],
            "volatility_category": ["high", "medium", "low", "High"],
            "report_type": [
                "daily_analysis",
                "Daily_analysis",
                "basic",
                "basic ",
                "weekly",
            ],
        }
        values_by_type = {
            "string": NAMES,
            "int": [1, 2, 2, 3, 50, -(2**31), 2**31 - 1],
            "bigint": [0, 7],
            "decimal(5,2)": ["0", "60"],
            schemas.PRICE_TYPE: PRICES,
            schemas.MONEY_TYPE: MONEY,
            schemas.TOTAL_TYPE: MONEY,
            schemas.CHANGE_TYPE: CHANGES,
        }
        candidates = values_by_column.get(name) or values_by_type.get(dtype)
        if dtype in EXTREMES and self.chance(0.02):
            candidates = EXTREMES[dtype]
        return self.pick(candidates) if candidates else self.time()

    def row(self, table: Table, non_null: tuple[str, ...], **overrides) -> dict:
        return {
            name: (
                None
                if name not in non_null and self.chance(0.08)
                else self.value(name, dtype)
            )
            for name, dtype in table.columns.items()
        } | overrides

    def tick(self, seq: int) -> dict:
        asset_id = self.asset_id()
        default_symbol = SYMBOLS[IDS.index(asset_id)]
        symbol = self.pick(SYMBOLS) if self.chance(0.03) else default_symbol
        non_null = ("observed_at", "name", "price_usd")
        row = self.row(schemas.TICKS, non_null, seq=seq, id=asset_id, symbol=symbol)
        return row | {
            "observed_at": max(row["observed_at"], MIDNIGHT - timedelta(days=31))
        }

    def quote(self):
        if self.chance(0.05):
            return self.pick([None, 3, "text", [], '{"id":"hot"}'])
        quote = {key: self.pick(NUMERIC_STRINGS) for key in FEED_KEYS.values()}
        quote |= {
            "id": self.asset_id(),
            "symbol": self.pick(SYMBOLS),
            "name": self.pick(NAMES),
        }
        quote |= {
            "rank": self.pick(["1", " -2 ", "+3", 4, "", None]),
            "extra": [{"id": "other"}],
        }
        if self.chance(0.2):
            quote[self.pick(list(FEED_KEYS.values()))] = self.pick(
                [*INVALID_STRINGS, None, True]
            )
        return quote

    def answer(self, data) -> dict:
        indent = self.pick([None, 1])
        ensure_ascii = self.chance(0.5)
        body = json.dumps({"data": data}, indent=indent, ensure_ascii=ensure_ascii)
        return {
            "observed_at": self.time(),
            "http_status": self.pick([200] * 12 + [399, 400, None]),
            "body": self.pick([*BODIES, body + "x"]) if self.chance(0.25) else body,
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=len(rows) // 10) + [rows[0]] * 5
        return self.random.sample(rows, len(rows))


def generate_edge_case_tables(seed: int) -> dict[Table, list[dict]]:
    """Generate rows for every input table, constrained only by each table's invariants."""
    gen = _EdgeCaseGenerator(seed)
    quote_batches = [
        [gen.quote() for _ in range(gen.pick([1, 5, 9]))] for _ in range(60)
    ]
    polls = [
        gen.answer(quotes[0] if gen.chance(0.05) else quotes)
        for quotes in quote_batches
    ]
    lookups = [gen.answer(gen.quote()) for _ in range(60)]
    asset_ids = [None if gen.chance(0.03) else gen.asset_id() for _ in range(1500)]
    history = [
        gen.row(schemas.PRICE_HISTORY, ("price_usd",), cryptocurrency_id=asset_id)
        for asset_id in asset_ids
    ]
    day_offsets = gen.random.sample(range(-1, 40), 25)
    history_tables = {
        schemas.PRICE_HISTORY: gen.with_copies(history),
        schemas.DAILY_PERFORMANCE: [
            gen.row(
                schemas.DAILY_PERFORMANCE,
                (),
                report_date=AS_OF.date() - timedelta(days=n),
            )
            for n in day_offsets
        ],
    }
    for table, row_count in [
        (schemas.RANKING_HISTORY, 250),
        (schemas.VOLATILITY_ANALYSIS, 150),
        (schemas.TOP_MOVERS, 150),
        (schemas.MARKET_SENTIMENT, 100),
        (schemas.REPORTS, 40),
    ]:
        rows = [gen.row(table, ("symbol", "report_type")) for _ in range(row_count)]
        boundary_rows = [
            row | {table.time: ts} for row, ts in zip(rows, CUTOFF_BOUNDARY_TIMES)
        ]
        history_tables[table] = gen.with_copies(rows) + boundary_rows
    return {
        schemas.FEED_RESPONSES: gen.with_copies(
            [poll | {"poll_id": n, "request_limit": 5} for n, poll in enumerate(polls)]
        ),
        schemas.FEED_LOOKUPS: gen.with_copies(
            [
                row | {"lookup_id": n, "requested_id": "hot"}
                for n, row in enumerate(lookups)
            ]
        ),
        schemas.TICKS: gen.with_copies([gen.tick(seq) for seq in range(-5, 900)]),
        schemas.ASSETS: [
            gen.row(schemas.ASSETS, ("symbol", "name"), id=asset_id)
            for asset_id in [*IDS, "never quoted"]
            if gen.chance(0.9)
        ],
        **{
            table: [row | {"id": 3 * n - 20} for n, row in enumerate(rows)]
            for table, rows in history_tables.items()
        },
    }
