"""A small synthetic market dataset with many edge-case rows and enough activity to trigger every rule."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.support import MINUTE, new_york, utc

PRICES = ("open", "high", "low", "close")

INSTRUMENTS = [
    {
        "symbol": symbol,
        "vendor_symbol": symbol,
        "asset_class": asset_class,
        "tick_size": tick_size,
        "tick_value": tick_value,
    }
    for symbol, asset_class, tick_size, tick_value in [
        ("STOCK", "stock", 0.01, 1.0),
        ("INDEX", "index", 0.01, 0.5),
        ("FUT", "future", 0.25, 5.0),
        ("SHORT_FUT", "future", 0.25, 5.0),
    ]
]


def generate_candles(
    rng: random.Random,
    count: int,
    start_price: float,
    tick_size: float,
    step_ticks: float,
    persistence: float = 0.0,
):
    """Yield tick-aligned random-walk OHLC candles. ``persistence`` adds a slowly varying, predictable drift."""
    open_, drift = round(start_price / tick_size), 0.0
    for _ in range(count):
        drift = 0.98 * drift + rng.gauss(0, persistence * step_ticks / 5)
        close = open_ + round(rng.gauss(drift, step_ticks))
        high = max(open_, close) + round(abs(rng.gauss(0, step_ticks / 2)))
        low = min(open_, close) - round(abs(rng.gauss(0, step_ticks / 2)))
        yield {
            name: round(ticks * tick_size, 6)
            for name, ticks in zip(PRICES, (open_, high, low, close))
        }
        open_ = close


def _inject_invalid_values(
    rng: random.Random,
    rows: list[dict],
    columns: tuple[str, ...],
    fraction: float = 0.02,
) -> list[dict]:
    return [
        (
            row | {rng.choice(columns): rng.choice([None, 0.0])}
            if rng.random() < fraction
            else row
        )
        for row in rows
    ]


def _inject_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 20)
    rng.shuffle(rows)
    return rows


def deliveries(rows: list[dict]) -> list[dict]:
    """Add ingestion metadata to minute bars: a ``row_id`` in input order and ``loaded_at`` set to ``ts``."""
    return [
        row | {"row_id": row_id, "loaded_at": row["ts"]}
        for row_id, row in enumerate(rows, 1)
    ]


def walk(
    rng: random.Random,
    symbol: str,
    timestamps: list[datetime],
    step_ticks: float = 8,
    persistence: float = 0.0,
):
    """Generate random-walk minute bars for one symbol at the given timestamps."""
    return [
        candle
        | {
            "symbol": symbol,
            "ts": ts,
            "volume": float(rng.randint(1, 900)),
            "vwap": candle["close"],
        }
        for ts, candle in zip(
            timestamps,
            generate_candles(rng, len(timestamps), 200, 0.01, step_ticks, persistence),
        )
    ]


def minute_bars(rng: random.Random) -> list[dict]:
    """Generate bars for a stock with gaps over three years, a sparse index across a DST change, and a one-bar symbol."""
    days = [
        date(2023, 5, 1) + timedelta(days=offset)
        for offset in (0, 1, 2, 3, 400, 401, 402, 900, 903, 904, 905)
    ]
    stock_times = [
        new_york(f"{day} 09:25") + k * MINUTE
        for day in days
        for k in range(400)
        if rng.random() < 0.9
    ]
    index_times = [utc("2025-10-06 00:00") + 25 * k * MINUTE for k in range(2600)]
    index_bars = walk(rng, "INDEX", index_times, persistence=1.0)
    for i, row in enumerate(index_bars):
        row.update(
            {column: round(row[column] + 0.4 * (i // 7 % 9), 2) for column in PRICES}
        )
    for row in index_bars[500:590]:
        row.update(dict.fromkeys(PRICES, index_bars[499]["close"]), volume=0.0)
    index_bars[900]["low"] = index_bars[900]["high"] + 0.05
    rows = (
        walk(rng, "STOCK", stock_times)
        + index_bars
        + walk(rng, "LONE", index_times[:1])
    )
    corrections = [row | {"close": row["high"] + 0.02} for row in rng.sample(rows, 100)]
    return deliveries(
        _inject_invalid_values(rng, rows + corrections, (*PRICES, "volume", "vwap"))
    )


def range_bars(
    rng: random.Random, persistence: float = 0.5, count: int = 2400
) -> list[dict]:
    """Generate three years of futures bars with time gaps, tied and out-of-order timestamps, and gaps in ``bar_no``."""
    rows = []
    for symbol, bar_count in (("FUT", count), ("SHORT_FUT", 150), ("UNLISTED", 300)):
        ts, bar_no = utc("2023-03-12 22:00"), 1000
        for i, candle in enumerate(
            generate_candles(rng, bar_count, 15000, 0.25, 42, persistence)
        ):
            ts += (
                timedelta(days=150)
                if i % (count // 8) == 0
                else timedelta(seconds=rng.choice([-2, 0, 20, 45, 90]))
            )
            bar_no += rng.choice([1, 1, 1, 3])
            ask = float(rng.randint(0, 200))
            bid = float(rng.randint(0, 200))
            order_flow = {
                "volume": ask + bid,
                "ask": ask,
                "bid": bid,
                "delta": ask - bid,
                "max_delta": ask,
                "min_delta": -bid,
            }
            row = (
                candle
                | order_flow
                | {
                    "symbol": symbol,
                    "bar_no": bar_no,
                    "ts": ts,
                    "session_delta": float(i % 50),
                }
            )
            rows.append(
                row | {rng.choice(["ts", "low", "ask"]): None}
                if rng.random() < 0.02
                else row
            )
    return _inject_duplicates(rng, rows)


def classifier_scores(rng: random.Random, bars: list[dict]) -> list[dict]:
    """Generate scores for every bar in each of two trials, rounded to produce many ties."""
    rows = []
    for symbol, bar_no in sorted({(bar["symbol"], bar["bar_no"]) for bar in bars}):
        for trial in (0, 1):
            scores = {
                name: rng.choice([None, *[round(rng.betavariate(6, 6), 2)] * 50])
                for name in ("p_up", "p_long", "p_short")
            }
            stage = "validation" if bar_no < 3600 else "test"
            rows.append(
                scores
                | {
                    "symbol": symbol,
                    "experiment": "price",
                    "trial": trial,
                    "bar_no": bar_no,
                    "fold": 0,
                    "stage": stage,
                }
            )
    return rows


def generate_order_flow(
    rng: random.Random, persistence: float = 0.3, count: int = 3000
) -> tuple[list[dict], list[dict]]:
    """Generate venue minute bars with frequent, sometimes clustered bursts, and footprints with stacked imbalances."""
    venue_minutes, footprints = [], []
    for symbol, bar_count, step_ticks in (
        ("COIN", count, 60),
        ("CALM_COIN", count, 22),
        ("NEW_COIN", 40, 60),
    ):
        ts, burst = utc("2025-07-31 20:00"), 0
        for i, candle in enumerate(
            generate_candles(rng, bar_count, 9000, 0.1, step_ticks, persistence)
        ):
            ts += (
                timedelta(days=70)
                if i % 1100 == 1099
                else rng.choice([1] * 30 + [4]) * MINUTE
            )
            is_burst = rng.random() < (
                0.35 if burst else 0.04 if i % 1000 < 650 else 0.0
            )
            burst = (
                (1 if candle["close"] > candle["open"] else -1) * rng.randint(15, 60)
                if is_burst
                else 0
            )
            for venue in ("perp", "spot", "inverse", "combined"):
                order_flow = {
                    name: round(rng.gauss(burst, 1), 2)
                    for name in ("delta", "vd_b2", "vd_b10", "vd_b11")
                }
                row = order_flow | {
                    "symbol": symbol,
                    "venue": venue,
                    "ts": ts,
                    "oi_close": float(rng.randint(990, 1010)),
                }
                venue_minutes.append(
                    row
                    | candle
                    | {"volume": round(rng.uniform(5, 15) + 4 * abs(burst), 2)}
                    if venue == "perp"
                    else row
                )
            if rng.random() < 0.15:
                dominant_side, opposite_side = rng.choice(
                    [("buy", "sell"), ("sell", "buy")]
                )
                levels = [
                    {
                        "price": float(int(candle["low"]) + k),
                        dominant_side: rng.choice([12.0, *[13.5] * 8]),
                        opposite_side: 4.5,
                    }
                    for k in range(9)
                ]
                footprints.append(
                    {
                        "symbol": symbol,
                        "venue": "perp",
                        "ts": ts,
                        "bin_size": 1.0,
                        "levels": levels,
                    }
                )
                footprints.append(
                    {
                        "symbol": symbol,
                        "venue": "inverse",
                        "ts": ts,
                        "bin_size": 0.5,
                        "levels": rng.choice([None, []]),
                    }
                )
    dirty_minutes = _inject_invalid_values(
        rng, venue_minutes, ("close", "volume", "delta", "vd_b10", "oi_close")
    )
    return _inject_duplicates(rng, dirty_minutes), _inject_duplicates(rng, footprints)


def tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all synthetic tables, keyed by table name."""
    rng = random.Random(seed)
    futures_bars = range_bars(rng)
    venue_minutes, footprints = generate_order_flow(rng)
    return {
        "instruments": INSTRUMENTS,
        "minute_bars": minute_bars(rng),
        "range_bars": futures_bars,
        "classifier_scores": classifier_scores(rng, futures_bars),
        "venue_minutes": venue_minutes,
        "footprints": footprints,
    }
