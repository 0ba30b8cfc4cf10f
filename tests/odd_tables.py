"""Small synthetic landing tables that cover the edge cases the schemas allow."""

import json
from datetime import UTC, date, datetime, timedelta
from math import inf, nan
from random import Random

from tests.helpers import nth_friday, write_landing_table, random_walk

TICKERS = ["AAA", "aaa", "BRK-B", "VOD.L", " PAD", 'QU"O,TE', "ÜBER"]
ZONES = [
    "America/New_York",
    "Asia/Tokyo",
    "Pacific/Kiritimati",
    "America/Argentina/Salta",
    "+05:00",
    "N/A",
    "",
    None,
]
MISSING_VALUES = [None, nan, inf, -inf]
NOW = datetime(2025, 9, 17, 9, tzinfo=UTC)


def write_edge_case_tables(landing_dir: str) -> None:
    rng = Random(7)
    tables = {
        "price_bars": _make_bars(rng),
        "index_bars": _make_index_bars(rng),
        "macro_observations": _make_observations(
            rng, {"CPIAUCSL": 30, "DFF": 3, "GDP": 91, "unrate": 30, None: 200}
        ),
        "economic_panel": _make_observations(
            rng, {"D": 9, "d": 7, "M": 31, "Q": 91, "Y": 365, "ONE": 9000, None: 400}
        ),
        "weekly_store": _make_weekly_store(rng),
        "dividend_events": _make_dividends(rng),
        "analyst_grades": _make_grades(),
        "company_fetches": _make_fetches(),
    }
    for name, rows in tables.items():
        rows += rng.sample(rows, len(rows) // 5)
        rng.shuffle(rows)
        write_landing_table(landing_dir, name, rows)
    write_landing_table(landing_dir, "market_store", _make_market_store(rng))
    write_landing_table(landing_dir, "forecast_ledger", _make_ledger(rng))
    write_landing_table(landing_dir, "order_cache", _make_sarima_orders())
    write_landing_table(
        landing_dir,
        "archive_files",
        [(path, body, NOW) for path, body in _make_archive_files().items()],
    )


def _maybe_missing(
    rng: Random, value: float, missing_rate: float = 0.15
) -> float | None:
    return rng.choice(MISSING_VALUES) if rng.random() < missing_rate else value


def _make_bars(rng: Random) -> list[tuple]:
    """Generate price bars around the load window boundaries, a DST transition and a long trading halt."""
    start_times = [
        datetime(2019, 12, 29),
        datetime(2020, 3, 6),
        datetime(2025, 8, 12),
        datetime(2025, 9, 8),
    ]
    rows = []
    for bar_id in range(-400, 400, 2):
        event_ts = rng.choice(start_times).replace(tzinfo=UTC) + timedelta(
            hours=rng.randrange(200)
        )
        ticker = rng.choice([*TICKERS, "NEW", None])
        timezone = rng.choice(ZONES)
        for revision in range(1 + (rng.random() < 0.2)):
            prices = [
                _maybe_missing(rng, round(rng.uniform(-1, 90), 2), 0.3)
                for _ in range(4)
            ]
            ingest_ts = min(
                event_ts + timedelta(hours=rng.choice([-900, 1, 1, 5, 80, 9000])), NOW
            )
            bar_ts = None if bar_id % 62 == 0 else event_ts
            rows.append(
                (
                    bar_id + revision,
                    ticker,
                    bar_ts,
                    timezone,
                    *prices,
                    rng.choice([None, 0, 500]),
                    ingest_ts,
                )
            )
    return rows


def _make_index_bars(rng: Random) -> list[tuple]:
    day_ranges = {
        "^GSPC": (-20, 2100),
        "^IXIC": (300, 900),
        "^vix": (0, 2100),
        None: (0, 50),
    }
    rows = []
    for symbol, (start, end) in day_ranges.items():
        for offset in [
            *rng.choices(range(start, end), k=150),
            *range(end - 30, end),
            end - 1,
        ]:
            day = (
                None
                if rng.random() < 0.03
                else date(2020, 1, 1) + timedelta(days=offset)
            )
            prices = (*[_maybe_missing(rng, rng.uniform(1, 9)) for _ in range(4)], 7)
            rows.append(
                (len(rows), symbol, day, None if rng.random() < 0.1 else prices)
            )
    return rows


def _make_observations(rng: Random, intervals_by_series: dict) -> list[tuple]:
    rows = []
    for series_id, interval_days in intervals_by_series.items():
        for offset in range(0, 2200, interval_days):
            day = (
                None
                if rng.random() < 0.03
                else date(2019, 10, 31) + timedelta(days=offset)
            )
            for _ in range(rng.choice([1, 1, 2])):
                rows.append(
                    (
                        len(rows) * 37 % 10_007,
                        series_id,
                        day,
                        _maybe_missing(rng, rng.uniform(-5, 5)),
                    )
                )
    return rows + [
        (20_000, "LATE", date(2025, 3, 1), 1.0),
        (20_001, "UNDATED", None, 1.0),
    ]


def _make_weekly_store(rng: Random) -> list[tuple]:
    rows = [
        ("UNDATED", None, None),
        ("UNPRICED", nth_friday(3), nan),
        ("ÜBER", nth_friday(291) + timedelta(days=3), 5.0),
    ]
    series_lengths = {
        "AAA": 292,
        "aaa": 53,
        "BRK-B": 298,
        "VOD.L": 130,
        " PAD": 1,
        'QU"O,TE': 4,
        "ÜBER": 62,
    }
    for seed, (ticker, n_weeks) in enumerate(series_lengths.items()):
        for week, close in enumerate(random_walk(n_weeks, seed)):
            if week % 41 != 17:
                close = {110: 0.0, 120: -1.5}.get(
                    week, 20.0 if 150 <= week < 165 else close
                )
                rows.append(
                    (ticker, nth_friday(week), _maybe_missing(rng, close, 0.03))
                )
    return rows


def _make_market_store(rng: Random) -> list[tuple]:
    walks = [random_walk(294, seed) for seed in range(8)]
    weeks = [week for week in range(294) if week % 50 != 20]
    rows = [
        (nth_friday(week), *[_maybe_missing(rng, walk[week], 0.03) for walk in walks])
        for week in weeks
    ]
    return rows + [(nth_friday(294) + timedelta(days=4), 1.0, *[None] * 7)]


def _make_ledger(rng: Random) -> list[tuple]:
    week_ranges = [
        ("AAA", 200, 280),
        ("BRK-B", 105, 298),
        ("AAA", 270, 289),
        ("NOPRICE", 250, 270),
        ("VOD.L", -9, -2),
    ]
    rows = [
        ("UNDATED", None, 1.0, 1.0, 1.0, 1.0),
        ('QU"O,TE', nth_friday(290), 7.0, 7.5, 1e-7, None),
    ]
    for seed, (ticker, first_week, last_week) in enumerate(week_ranges):
        for week, close in zip(
            range(first_week, last_week + 1), random_walk(300, seed)
        ):
            forecasts = [
                _maybe_missing(rng, close + rng.gauss(0, 2), 0.03) for _ in range(3)
            ]
            actual = (
                None
                if week == last_week
                else _maybe_missing(rng, 0.0 if week == 260 else close, 0.03)
            )
            rows.append((ticker, nth_friday(week), *forecasts, actual))
    return [(entry_id - 50, *row, NOW) for entry_id, row in enumerate(rows)]


def _make_sarima_orders() -> list[tuple]:
    return [
        ("AAA", [0, 1, 0], [0, 1, 0, 52]),
        ("BRK-B", [1, None, 0], [0, 1, 0, 52]),
        ("VOD.L", [4, 1, 0], [0, 1, 0, 52]),
        ("ÜBER", [3, 2, 3], [2, 1, 2, 52]),
        (" PAD", [0, 0, 0], [0, 1, 0, 52]),
        ("NOPRICE", [], None),
    ]


def _make_dividends(rng: Random) -> list[tuple]:
    timestamps = [None, *(NOW + timedelta(hours=hours) for hours in range(0, 60, 5))]
    return [
        (
            event_id,
            rng.choice(TICKERS),
            rng.choice(timestamps),
            rng.choice(ZONES),
            _maybe_missing(rng, event_id / 8),
        )
        for event_id in range(60)
    ]


def _make_grades() -> list[tuple]:
    valid_dates = [
        "2024-02-29",
        "2024-03-10 02:30:00",
        "2024-03-10T23:59:59Z",
        "2024-11-03T01:30:00-05:00",
    ]
    invalid_dates = [
        None,
        "",
        "2023-02-29",
        "2024-1-5",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00",
        "2024-01-05Z",
    ]
    raw_dates = [
        *valid_dates,
        *invalid_dates,
        " 2024-01-05",
        "2024-01-05\n",
        "2024-01-05 10:00:00.5",
    ]
    return [
        (grade_id, TICKERS[grade_id % 7], raw_date, "Firm", " Buy ", "", None)
        for grade_id, raw_date in enumerate(raw_dates)
    ]


def _make_fetches() -> list[tuple]:
    """Generate company fetch rows with deliberately truncated or malformed JSON responses."""
    timestamps = [
        0,
        9_999_999_999,
        10_000_000_000,
        -1,
        1.5,
        "1700000000",
        None,
        1_700_000_000,
    ]
    news_json = json.dumps(
        [{"title": 'Ünï "📈"', "link": None, "pubDate": ts} for ts in timestamps]
        + [{"Title": "x"}]
    )
    news_payloads = [
        news_json,
        news_json[:-9],
        news_json + " x",
        "[]",
        "[1]",
        '[{"pubDate": 1}, null]',
        '{"pubDate": 1}',
        None,
    ]
    news_payloads += [
        '[{"pubDate": null, "a": {"pubDate": 1}}]',
        "[{'pubDate': 1}]",
        '[{"pubDate": "soon"}]',
    ]
    fundamentals = {
        "marketCap": 10**22,
        "trailingPE": "-1.5e1",
        "forwardPE": "Infinity",
        "priceToBook": 0,
    }
    info_json = json.dumps(
        fundamentals
        | {"debtToEquity": {"raw": 1}, "returnOnEquity": True, "grossmargins": 1}
    )
    info_payloads = [
        info_json,
        info_json[:-1],
        info_json + "}",
        None,
        "[]",
        '{"peer": {"marketCap": 1}, "trailingPE": "1d"}',
    ]
    rows = [
        (fetch_id, f"t{fetch_id}", NOW, payload, info_payloads[fetch_id % 6])
        for fetch_id, payload in enumerate(news_payloads)
    ]
    return rows + [(100, "T1", NOW - timedelta(days=1), None, info_json)]


def _make_archive_files() -> dict[str, str | None]:
    """Return archive file contents keyed by path, with deliberately malformed names and contents."""
    prices_csv = "Date,Weekly_Close\n2024-01-05,1.5\n2024-01-12,2.5\n"
    ledger_csv = "Date,ticker,sarima_pred,auto_pred,sequence_pred,actual\n2024-01-12,AAA,1,2,3,4\n2024-01-19,,1,nan,3,\n"
    run_prefix = "predictions/model_predictions_20240113_090000"
    return {
        "snapshots/AAA_20240105_20240112/AAA_data.csv": prices_csv,
        "snapshots/AAA_20240106_20240112/AAA_data.csv": (
            '\ufeff"Weekly_Close","a,b",Date\r\n1e1,"x,y",2024-01-05 00:00:00-05:00\r\n\r\n,,\r\n7,,2024-01-12\r\n'
            '#N/A,,2024-01-12\r\n"3.",,"2024-01-19"\r\ninf,,2024-01-26\r\n1,,2024-02-30\r\n5'
        ),
        "snapshots/AAA_20240105_20241350/AAA_data.csv": prices_csv,
        "snapshots/AAA_backup/deeper/AAA_data.csv": prices_csv,
        "snapshots/BRK-B_20240105_20240112/BRK-B_data.csv": prices_csv,
        "snapshots/BRK-B_20240105_20240119/BRK-B_data.csv": "",
        "snapshots/VOD.L_20240105_20240119/VOD.L_data.csv.tmp": prices_csv,
        "snapshots/CCC_20240105_20240112/CCC_data.csv": prices_csv.replace(
            "Weekly_Close", "weekly_close"
        ),
        "snapshots/DDD_20240105_20240112/DDD_data.csv": None,
        "snapshots/EEE_20240105_20240112/EEE_data.csv": "\n" + prices_csv,
        "snapshots/aaa_x_20240105_20240112/aaa_x_data.csv": prices_csv,
        "snapshots/loose.csv": "Date\n",
        "snapshots/market_data_20230101_20230601/market_data.csv": "Date,CPI\n2024-01-05,1\n",
        "snapshots/market_data_20240105_20240112/market_data.csv": (
            "\ufeffDate,\"('SP500_Weekly_Close', '^GSPC')\",VIX_Weekly_Close_^VIX,cpi,CPI.1,CPI,Date.1\n"
            "2024-01-05,1,2,0,3,4,x\n2024-01-12,5,6,0,7,8,x\n2024-01-05,,20\n,,,\n"
        ),
        f"{run_prefix}_AAA_20240112_20240112.csv": ledger_csv,
        f"{run_prefix}_AAA_20240112_20240112.csv.bak": ledger_csv,
        f"{run_prefix}_ZZZ_20249999_20240112.csv": "actual,auto_error,Date\n4,failed,2024-01-12\n4,,2024-01-12\n4,,later\n",
        f"{run_prefix}_BRK-B.csv": ledger_csv.replace("AAA", '" b,x"'),
        "predictions/old/nested.csv": ledger_csv,
        "predictions/_hidden.csv": ledger_csv,
        "features/combined_data_until_999.csv": ledger_csv,
        "features/combined_data_until_0001000.csv": ledger_csv,
        "features/combined_data_until_1000.csv": "GDP,Date,ticker\n1,2024-01-12,\n1,2024-01-12,\nx,2024-01-19, a \n",
        "features/combined_data_until_later.csv": ledger_csv,
    }
