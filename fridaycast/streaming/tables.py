"""Streaming writers for the observation, feature and prediction tables."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fridaycast.sources.observations import usable_observations
from fridaycast.sources.tables import StoredTable
from fridaycast.stacking.features import build_feature_rows
from fridaycast.stacking.persistence import load_model
from fridaycast.streaming.upsert import build_upsert_writer


def build_observations_writer(
    feed: DataFrame, table: StoredTable, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that upserts the latest revision per series and date. Revisions can be years late, so keys never expire."""
    return build_upsert_writer(
        usable_observations(feed),
        table,
        ["series_id", "obs_date"],
        "obs_id",
        checkpoint_dir,
    )


def build_features_writer(
    ledger: DataFrame, market: DataFrame, table: StoredTable, checkpoint_dir: str
) -> DataStreamWriter:
    """Build a writer that joins the ledger stream to the static ``market`` table and upserts the latest run's rows."""
    return build_upsert_writer(
        build_feature_rows(ledger, market),
        table,
        ["ticker", "week_end"],
        "entry_id",
        checkpoint_dir,
    )


def build_predictions_writer(
    ledger: DataFrame,
    market: DataFrame,
    model_dir: str,
    table_path: str,
    checkpoint_dir: str,
) -> DataStreamWriter:
    """Build a writer that scores incoming ledger rows with the stacking model saved in ``model_dir``.

    Supports every regressor except nearest neighbours, which is batch-only.
    """
    scored = load_model(ledger.sparkSession, model_dir).predict(
        build_feature_rows(ledger, market)
    )
    predictions = scored.select("entry_id", "ticker", "week_end", "prediction")
    return predictions.writeStream.format("parquet").options(
        path=table_path, checkpointLocation=checkpoint_dir
    )
