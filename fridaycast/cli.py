"""Command-line interface: ``python -m fridaycast JOB --workspace FOLDER [options]``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from fridaycast.defaults import N_FOLDS, HISTORY_START, SEED
from fridaycast.forecasting.backtest import RefitForecaster
from fridaycast.operators.incremental import SAVE_MODES
from fridaycast.plans import (
    archive,
    basis,
    features,
    forecast,
    ledger,
    market,
    onboarding,
    orders,
    prices,
    weekly,
)
from fridaycast.plans.workspace import Workspace
from fridaycast.reporting import log
from fridaycast.session import get_session
from fridaycast.sources.landed import read_landed


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


KEY_VALUE_OPTION = {"type": _parse_key_value, "action": "append", "default": []}
MODEL_OPTIONS = ("--sequence-model", "--forecaster", "--without")

OPTIONS = {
    "--landing": {"required": True, "help": "folder of the landed Parquet feeds"},
    "--archive": {"required": True, "help": "folder of the CSV archive"},
    "--output": {"required": True, "help": "folder for the forecast document"},
    "--start": {
        "type": date.fromisoformat,
        "default": HISTORY_START,
        "help": "first day to load",
    },
    "--tickers": {"nargs": "+", "help": "default: all"},
    "--mode": {
        "choices": SAVE_MODES,
        "default": "overwrite",
        "help": "what to do with what is already stored",
    },
    "--trial": {
        "action": "store_true",
        "help": "backtest only three weeks of each series",
    },
    "--filed": {"action": "store_true", "help": "refresh prices from the filed bars"},
    "--force": {"action": "store_true", "help": "search even where an order is cached"},
    "--sequence-model": {
        "help": "an .onnx or .json model file; default: the bundled stand-in"
    },
    "--forecaster": KEY_VALUE_OPTION
    | {"metavar": "NAME=MODULE:CLASS", "help": "a further model with fit and predict"},
    "--without": {
        "nargs": "+",
        "default": (),
        "metavar": "NAME",
        "help": "standard forecasters that were retired",
    },
    "--retire": {
        "nargs": "+",
        "default": (),
        "metavar": "NAME",
        "help": "forecasters whose columns are to go",
    },
    "--models": {
        "required": True,
        "help": "folder of the saved regressors and their encoding",
    },
    "--header": KEY_VALUE_OPTION
    | {"metavar": "OLD=NEW", "help": "rename a header of the ledger files"},
    "--tolerance": {
        "type": float,
        "default": basis.TOLERANCE,
        "help": "drift up to which a basis still agrees",
    },
    "--min-overlap": {
        "type": int,
        "default": basis.MIN_OVERLAP_WEEKS,
        "help": "weeks needed to check a basis",
    },
    "--seed": {"type": int, "default": SEED},
    "--folds": {"type": int, "default": N_FOLDS},
    "--skip": {
        "nargs": "+",
        "choices": weekly.STAGES,
        "default": (),
        "help": "stages to leave out",
    },
}

# Maps each job name to its description, followed by its options.
JOBS = {
    "load-prices": (
        "Store bars as weekly closes",
        "--landing",
        "--start",
        "--tickers",
        "--mode",
    ),
    "refresh-prices": ("Extend the stale price series", "--landing"),
    "file-bars": ("File a delivery of bars by month", "--landing"),
    "refresh-filed-prices": ("Extend the stale price series from the filed bars",),
    "restate-prices": ("Bring corrections into stored weeks", "--landing", "--start"),
    "load-market": ("Store the market table", "--landing", "--start", "--mode"),
    "refresh-market": ("Extend the market table", "--landing"),
    "refresh-orders": ("Search the missing seasonal ARIMA orders", "--force"),
    "build-ledger": ("Run the first backtest", "--tickers", "--trial", *MODEL_OPTIONS),
    "refresh-ledger": (
        "Backtest the weeks after each last actual",
        "--tickers",
        *MODEL_OPTIONS,
    ),
    "change-forecasters": (
        "Backfill new forecasters and retire others",
        "--forecaster",
        "--retire",
    ),
    "onboard": (
        "Load and backtest the tickers that are new",
        "--landing",
        "--start",
        "--tickers",
        *MODEL_OPTIONS,
    ),
    "restate-basis": (
        "Rescale prices and ledger to the feed's basis",
        "--landing",
        "--tolerance",
        "--min-overlap",
    ),
    "forecast": (
        "Stack the ledger and write next Friday's forecast",
        "--output",
        "--seed",
        "--folds",
    ),
    "forecast-archive": (
        "Forecast from a CSV archive, into the workspace",
        "--archive",
        "--seed",
        "--folds",
    ),
    "fit-stacks": ("Fit the ten regressors and save them", "--models", "--seed"),
    "score": ("Score the pending weeks with saved regressors", "--models"),
    "weekly": (
        "Refresh everything, forecast and publish",
        "--landing",
        "--output",
        "--skip",
        "--filed",
        *MODEL_OPTIONS,
    ),
    "import-archive": (
        "Start the workspace from a CSV archive",
        "--archive",
        "--header",
    ),
    "export-archive": (
        "Bring a CSV archive of the prices, market table and ledger up to date",
        "--archive",
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(args.log_level)
    _run_job(Workspace(get_session(f"fridaycast {args.job}"), args.workspace), args)
    log.info("%s completed", args.job)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "fridaycast", description="Weekly price forecasting on Spark"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, (description, *options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.add_argument(
            "--workspace", required=True, help="folder of the stored tables"
        )
        subparser.add_argument(
            "--run-time",
            type=_parse_timestamp,
            default=datetime.now(UTC),
            help="default: now",
        )
        subparser.add_argument(
            "--log-level", choices=["INFO", "WARNING", "ERROR"], default="INFO"
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def _run_job(workspace: Workspace, args: Namespace) -> None:
    run_time = args.run_time
    run_date = args.run_time.date()

    def read_feed(name: str) -> DataFrame:
        return read_landed(workspace.spark, args.landing, name)

    def load_custom_forecasters() -> ledger.Forecasters:
        return {
            name: RefitForecaster(resolve_name(class_path))
            for name, class_path in args.forecaster
        }

    def get_forecasters() -> ledger.Forecasters:
        standard = ledger.standard_forecasters(args.sequence_model)
        return {
            name: standard[name] for name in standard if name not in args.without
        } | load_custom_forecasters()

    def build_features() -> None:
        features.build_features(
            workspace, workspace.ledger.read(), workspace.market.read()
        )

    match args.job:
        case "load-prices":
            prices.load_prices(
                workspace,
                read_feed("price_bars"),
                run_date,
                args.start,
                args.tickers,
                args.mode,
            )
        case "refresh-prices":
            prices.refresh_prices(workspace, read_feed("price_bars"), run_date)
        case "file-bars":
            prices.file_bars(workspace, read_feed("price_bars"))
        case "refresh-filed-prices":
            prices.refresh_prices(workspace, None, run_date)
        case "restate-prices":
            prices.restate_prices(
                workspace, read_feed("price_bars"), run_date, args.start
            )
        case "load-market":
            feeds = read_feed("index_bars"), read_feed("macro_observations")
            market.load_market(workspace, *feeds, run_date, args.start, args.mode)
        case "refresh-market":
            market.refresh_market(
                workspace,
                read_feed("index_bars"),
                read_feed("macro_observations"),
                run_date,
            )
        case "refresh-orders":
            orders.refresh_orders(workspace, workspace.prices.read(), args.force)
        case "build-ledger":
            closes = workspace.prices.read()
            ledger.build_ledger(
                workspace,
                closes,
                run_time,
                args.tickers,
                args.trial,
                forecasters=get_forecasters(),
            )
        case "refresh-ledger":
            closes = workspace.prices.read()
            ledger.refresh_ledger(
                workspace, closes, run_time, args.tickers, forecasters=get_forecasters()
            )
        case "change-forecasters":
            ledger.change_forecasters(
                workspace,
                workspace.prices.read(),
                load_custom_forecasters(),
                args.retire,
            )
        case "onboard":
            bars = read_feed("price_bars")
            onboarding.onboard_tickers(
                workspace, bars, run_time, args.start, args.tickers, get_forecasters()
            )
        case "restate-basis":
            basis.restate_basis(
                workspace,
                read_feed("price_bars"),
                run_date,
                args.tolerance,
                args.min_overlap,
            )
        case "forecast":
            forecast.forecast_from_ledger(
                workspace, args.output, run_date, args.seed, args.folds
            )
        case "forecast-archive":
            paths = args.archive, workspace.root
            forecast.forecast_from_archive(
                workspace.spark, *paths, run_date, args.seed, args.folds
            )
        case "fit-stacks":
            build_features()
            forecast.fit_stacks(workspace, args.models, seed=args.seed)
        case "score":
            build_features()
            forecast.score_pending(workspace, args.models)
        case "weekly":
            run_args = workspace, args.landing, args.output, run_time
            weekly.run_week(
                *run_args,
                args.skip,
                forecasters=get_forecasters(),
                filed_bars=args.filed,
            )
        case "import-archive":
            archive.import_archive(workspace, args.archive, dict(args.header))
        case "export-archive":
            tables = workspace.prices.read(), workspace.ledger.read()
            archive.sync_archive(
                args.archive, *tables, run_time, workspace.market.read()
            )
