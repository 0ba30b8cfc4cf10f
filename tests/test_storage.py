import json
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, isnull

from fridaycast.sources import archive
from fridaycast.sources.files import list_files, read_files, unpack_archive
from fridaycast.sources.landed import read_landed
from fridaycast.sources.tables import StoredTable
from tests.helpers import rows_of, make_weekly_store, table


def test_failed_write_preserves_previous_version(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.replace(spark.range(3))
    with pytest.raises((PySparkException, Py4JJavaError)):
        stored_table.replace(spark.range(9).filter(isnull(assert_true(col("id") < 8))))
    assert rows_of(stored_table.read()) == [(0,), (1,), (2,)]


def test_read_snapshot_is_isolated_from_later_writes(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.replace(spark.range(1), "first")
    snapshot_df = stored_table.read()
    stored_table.append(snapshot_df.selectExpr("id + 1 AS id", "'unknown' AS extra"))
    assert (
        rows_of(stored_table.read()) == [(0,), (1,)]
        and not stored_table.retired_folders()
    )

    stored_table.replace(stored_table.read().filter("id = 1"))
    assert (rows_of(snapshot_df), rows_of(stored_table.read())) == ([(0,)], [(1,)])
    assert [folder.split("/")[-1][:5] for folder in stored_table.retired_folders()] == [
        "first"
    ]


def test_runs_are_stored_as_standard_parquet_partitions(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    for start, end in ((0, 1), (1, 1), (1, 2), (2, 3)):
        stored_table.append(spark.range(start, end), unless_empty=True)
    assert len(stored_table.runs()) == 3 and rows_of(stored_table.read()) == [
        (0,),
        (1,),
        (2,),
    ]
    assert rows_of(spark.read.parquet(f"{tmp_path}/{stored_table.folder()}/rows")) == [
        (0, 1),
        (1, 3),
        (2, 4),
    ]


def test_read_distinguishes_empty_table_from_missing_table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        stored_table.read()
    stored_table.replace(spark.range(0))
    assert stored_table.read().isEmpty()


def test_rows_state_and_note_are_committed_atomically(spark, tmp_path):
    def get_max_id(written_df):
        return written_df.agg(F.max("id"))

    def raise_os_error(written_df):
        raise OSError("lost the connection")

    stored_table = StoredTable(spark, str(tmp_path))
    stored_table.append(spark.range(2), get_max_id, note="first")
    with pytest.raises(OSError):
        stored_table.append(spark.range(2, 3), raise_os_error, note="second")
    assert (*map(rows_of, stored_table.read_with_state()), stored_table.note()) == (
        [(0,), (1,)],
        [(1,)],
        "first",
    )
    stored_table.append(spark.range(2, 3), get_max_id)
    assert (*map(rows_of, stored_table.read_with_state()), stored_table.note()) == (
        [(0,), (1,), (2,)],
        [(2,)],
        "first",
    )
    stored_table.replace(stored_table.read())
    assert (stored_table.read_with_state()[1], stored_table.note()) == (None, "first")


def test_read_landed_rejects_missing_columns(spark, tmp_path):
    make_weekly_store(spark, A=[1.0]).drop("weekly_close").write.parquet(
        f"{tmp_path}/weekly_store.parquet"
    )
    with pytest.raises(ValueError, match="weekly_close"):
        read_landed(spark, str(tmp_path), "weekly_store")


def test_archive_files_round_trip(spark, tmp_path):
    files = [("a/.hidden", "x"), ("a/b c/100% [d].csv.gz", "é\r\n"), ("a/empty+", "")]
    root = str(tmp_path / "an [archive] 50%+")
    unpack_archive(
        spark.createDataFrame([*files, ("z/other", "")], ["file_path", "body"]), root
    )
    assert rows_of(read_files(list_files(spark, root, "a"), root)) == files


def test_unpack_archive_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PySparkException, match="outside the archive"):
        unpack_archive(
            spark.createDataFrame([("../escaped", "")], ["file_path", "body"]),
            str(tmp_path / "root"),
        )
    assert not (tmp_path / "escaped").exists()


def test_empty_archive_raises_file_not_found(spark, tmp_path):
    for reader in (
        archive.read_market_snapshot,
        archive.read_ledger_files,
        archive.read_latest_features,
    ):
        with pytest.raises(FileNotFoundError):
            reader(spark, str(tmp_path))


def test_does_not_fall_back_to_older_market_snapshot(spark, tmp_path):
    names = ["20240105_20240112/market_data.csv", "20240105_20240119/notes.txt"]
    files = [(f"snapshots/market_data_{name}", "Date\n") for name in names]
    unpack_archive(spark.createDataFrame(files, ["file_path", "body"]), str(tmp_path))
    with pytest.raises(FileNotFoundError, match="20240119"):
        archive.read_market_snapshot(spark, str(tmp_path))


def test_invalid_archive_files_are_logged(spark, odd_landing, tmp_path, caplog):
    files_df = read_landed(spark, odd_landing, "archive_files")
    unpack_archive(files_df, str(tmp_path))
    archive.read_price_snapshots(spark, str(tmp_path))
    archive.discover_tickers(files_df)
    assert "(5): BRK-B, CCC, DDD, EEE, VOD.L" in caplog.text
    assert (
        "(2): _hidden.csv, model_predictions_20240113_090000_BRK-B.csv" in caplog.text
    )
