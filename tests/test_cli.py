import pytest

from fridaycast.cli import main
from fridaycast.plans.workspace import Workspace
from tests.helpers import make_bars, rows_of


def test_workspace_round_trips_through_archive_export_and_import(
    spark, landing, tmp_path
):
    def run_job(
        job: str, *options: str, workspace: str = "first", run_date: str = "2025-09-17"
    ) -> None:
        main(
            [
                job,
                "--workspace",
                f"{tmp_path}/{workspace}",
                "--run-time",
                run_date,
                "--log-level",
                "WARNING",
                *options,
            ]
        )

    for job in ("load-prices", "load-market"):
        run_job(job, "--landing", landing, run_date="2025-08-01")
    for job in ("refresh-prices", "refresh-market"):
        run_job(job, "--landing", landing)
    run_job("build-ledger", "--trial")
    run_job("export-archive", "--archive", f"{tmp_path}/archive")
    run_job("import-archive", "--archive", f"{tmp_path}/archive", workspace="second")

    source, target = (
        Workspace(spark, f"{tmp_path}/{name}") for name in ("first", "second")
    )
    for table_name in ("prices", "market", "ledger"):
        source_rows, target_rows = (
            rows_of(getattr(workspace, table_name).read().drop("run_date", "entry_id"))
            for workspace in (source, target)
        )
        assert source_rows and source_rows == target_rows


def test_onboard_with_custom_forecaster_and_restate_after_stock_split(
    spark, workspace, tmp_path
):
    def run_job(job: str, *options: str) -> None:
        main(
            [
                job,
                "--workspace",
                workspace.root,
                "--run-time",
                "2020-06-01",
                "--log-level",
                "WARNING",
                *options,
            ]
        )

    make_bars(spark, A=[2.0, 4.0, 6.0]).write.parquet(
        f"{tmp_path}/before/price_bars.parquet"
    )
    make_bars(spark, A=[1.0, 2.0, 3.0], B=[9.0, 7.0]).write.parquet(
        f"{tmp_path}/after/price_bars.parquet"
    )
    forecaster_args = "--forecaster", "trend=fridaycast.forecasting.models:LinearTrend"
    run_job("load-prices", "--landing", f"{tmp_path}/before")
    run_job("build-ledger", *forecaster_args)
    run_job("onboard", "--landing", f"{tmp_path}/after", *forecaster_args)
    run_job("restate-basis", "--landing", f"{tmp_path}/after")
    assert rows_of(workspace.ledger.read().select("ticker", "trend_pred")) == [
        ("A", 4.0),
        ("B", 5.0),
    ]


def test_refresh_from_ingested_bars_and_retire_forecaster(spark, workspace, tmp_path):
    def run_job(job: str, *options: str, run_date: str = "2020-06-01") -> None:
        main(
            [
                job,
                "--workspace",
                workspace.root,
                "--run-time",
                run_date,
                "--log-level",
                "WARNING",
                *options,
            ]
        )

    make_bars(spark, A=[2.0, 4.0, 6.0, 8.0]).write.parquet(
        f"{tmp_path}/price_bars.parquet"
    )
    forecaster_args = (
        "--forecaster",
        "trend.v2=fridaycast.forecasting.models:LinearTrend",
    )
    run_job("load-prices", "--landing", str(tmp_path), run_date="2020-01-11")
    run_job("file-bars", "--landing", str(tmp_path))
    run_job("refresh-filed-prices")
    run_job("build-ledger", "--without", "sarima", "sequence")
    run_job("change-forecasters", *forecaster_args, "--retire", "auto")
    assert rows_of(workspace.ledger.read().drop("entry_id", "week_end", "run_ts")) == [
        ("A", 10.0, None)
    ]
    with pytest.raises(ValueError, match="trend.v2"):
        run_job("refresh-ledger")
