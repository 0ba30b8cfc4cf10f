"""Queries that build features, fit the stacking model and publish its forecast."""

from datetime import timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, format_string, lit, weekofyear

from fridaycast.defaults import MACRO_COLUMNS
from fridaycast.forecasting.backtest import RefitForecaster
from fridaycast.forecasting.models import LinearTrend
from fridaycast.operators.latest import last_known
from fridaycast.plans.company import company_covariates, season_and_firm_features
from fridaycast.plans.features import build_features
from fridaycast.plans.forecast import fit_stacks, forecast_from_ledger, score_pending
from fridaycast.plans.ledger import (
    adopt_ledger,
    build_ledger,
    change_forecasters,
    refresh_ledger,
    standard_forecasters,
)
from fridaycast.plans.market import adopt_market
from fridaycast.plans.orders import adopt_orders
from fridaycast.plans.prices import adopt_prices
from fridaycast.plans.weekly import run_week
from fridaycast.plans.workspace import Workspace
from fridaycast.queries.common import (
    RUN_DATE,
    RUN_TIME,
    YEAR_START,
    create_temp_workspace,
)
from fridaycast.queries.company import (
    dividends_table,
    news_table,
    recommendations_table,
)
from fridaycast.session import checkpoint, new_temp_path, materialize_to_parquet
from fridaycast.sources.company import parse_recommendations
from fridaycast.sources.document import DOCUMENT_NAME, read_document
from fridaycast.sources.landed import read_landed
from fridaycast.sources.stored import forecast_columns
from fridaycast.stacking.encoding import describe_features, build_design_rows
from fridaycast.stacking.ensembles import (
    AdaBoost,
    DecisionTree,
    ExtraTrees,
    GradientBoosting,
    RandomForest,
)
from fridaycast.stacking.features import (
    build_feature_rows,
    assign_splits,
    filter_training_rows,
)
from fridaycast.stacking.levels import count_levels
from fridaycast.stacking.linear import Lasso, LeastSquares, Ridge
from fridaycast.stacking.neighbours import NearestNeighbours
from fridaycast.stacking.saved import score_with_each
from fridaycast.stacking.selection import (
    cross_validate,
    standard_regressors,
    validate_by_year,
)
from fridaycast.stacking.svr import SupportVector
from fridaycast.stacking.training import Regressor, Stack, assign_folds

ROW_KEYS = ("entry_id", "ticker", "week_end")

# Time of the initial Saturday ledger build, early enough that the ledger is due for a refresh at RUN_TIME.
FIRST_RUN = RUN_TIME - timedelta(days=81)


def feature_table_build(spark: SparkSession, landing: str) -> DataFrame:
    """Build, store and return the feature table."""
    return build_features(
        create_temp_workspace(spark), *_read_ledger_and_market(spark, landing)
    )


def labelled_split(spark: SparkSession, landing: str) -> DataFrame:
    """Return each feature row's forward-filled macro values and its split: train, pending or dropped."""
    return _load_labelled_rows(spark, landing).select(
        *ROW_KEYS, *MACRO_COLUMNS, "n_missing", "split_name"
    )


def feature_scaling(spark: SparkSession, landing: str) -> DataFrame:
    """Return the role and fitted preprocessing statistics of each feature column."""
    return describe_features(_load_training_rows(spark, landing))


def design_matrix(spark: SparkSession, landing: str) -> DataFrame:
    """Build the design matrix from rows with no missing features."""
    design_rows = build_design_rows(checkpoint(_load_labelled_rows(spark, landing)))
    return design_rows.selectExpr(
        "entry_id",
        "ticker",
        "is_train",
        "scaled",
        "int(slots[0]) AS ticker_slot",
        "n_inputs",
    )


def fold_assignment(spark: SparkSession, landing: str) -> DataFrame:
    """Assign each training row to a cross-validation fold."""
    return assign_folds(
        filter_training_rows(_load_labelled_rows(spark, landing)).select(*ROW_KEYS)
    )


def regressor_leaderboard(spark: SparkSession, landing: str) -> DataFrame:
    """Return cross-validation scores for the ten standard regressors."""
    return cross_validate(_load_training_rows(spark, landing), standard_regressors())


def time_ordered_validation(spark: SparkSession, landing: str) -> DataFrame:
    """Return the ridge stack's error for each year when trained on all earlier years."""
    return validate_by_year(_load_training_rows(spark, landing), Ridge())


def linear_stack(spark: SparkSession, landing: str) -> DataFrame:
    """Score pending rows with ordinary least squares."""
    return _predict_pending(spark, landing, LeastSquares())


def ridge_stack(spark: SparkSession, landing: str) -> DataFrame:
    """Score pending rows with ridge regression."""
    return _predict_pending(spark, landing, Ridge())


def lasso_stack(spark: SparkSession, landing: str) -> DataFrame:
    """Score pending rows with lasso regression."""
    return _predict_pending(spark, landing, Lasso())


def knn_stack(spark: SparkSession, landing: str) -> DataFrame:
    """Score pending rows with exact k-nearest neighbours."""
    return _predict_pending(spark, landing, NearestNeighbours())


def knn_stack_approximate(spark: SparkSession, landing: str) -> DataFrame:
    """Score this year's rows with approximate k-NN trained on earlier years, using a 0.5% distance tolerance."""
    predictions = _predict_this_year(spark, landing, NearestNeighbours(slack=0.005))
    is_fitted = "neighbour_ids" in predictions.columns
    neighbours = col("neighbour_ids") if is_fitted else array().cast("array<long>")
    return predictions.select(
        *ROW_KEYS, neighbours.alias("neighbour_ids"), "prediction"
    )


def decision_tree_stack(spark: SparkSession, landing: str) -> DataFrame:
    """Score this year's rows with a decision tree trained on earlier years."""
    return _predict_this_year(spark, landing, DecisionTree()).select(
        *ROW_KEYS, "prediction", "actual"
    )


def random_forest_stack(spark: SparkSession, landing: str) -> DataFrame:
    """Score this year's rows with a random forest trained on earlier years."""
    return _predict_this_year(spark, landing, RandomForest()).select(
        *ROW_KEYS, "prediction", "actual"
    )


def extra_trees_stack(spark: SparkSession, landing: str) -> DataFrame:
    """Score this year's rows with extremely randomised trees trained on earlier years."""
    return _predict_this_year(spark, landing, ExtraTrees()).select(
        *ROW_KEYS, "prediction", "actual"
    )


def gradient_boosting_stack(spark: SparkSession, landing: str) -> DataFrame:
    """Score this year's rows with gradient-boosted trees trained on earlier years."""
    return _predict_this_year(spark, landing, GradientBoosting()).select(
        *ROW_KEYS, "prediction", "actual"
    )


def adaboost_stack(spark: SparkSession, landing: str) -> DataFrame:
    """Score this year's rows with AdaBoost trained on earlier years."""
    return _predict_this_year(spark, landing, AdaBoost()).select(
        *ROW_KEYS, "prediction", "actual"
    )


def svr_stack(spark: SparkSession, landing: str) -> DataFrame:
    """Score all training and pending rows that have no missing features with support vector regression."""
    labelled = checkpoint(_load_labelled_rows(spark, landing))
    predictions = Stack.fit(SupportVector(), filter_training_rows(labelled)).predict(
        labelled.filter("n_missing = 0")
    )
    return predictions.select(*ROW_KEYS, "prediction", "actual")


def covariate_stack(spark: SparkSession, landing: str) -> DataFrame:
    """Score all rows with a ridge stack that adds company dividends, news and analyst grades as covariates."""
    ledger, market = _read_ledger_and_market(spark, landing)
    feeds = (
        load_table(spark, landing)
        for load_table in (dividends_table, news_table, recommendations_table)
    )
    covariates = company_covariates(ledger, *feeds)
    features = build_features(
        create_temp_workspace(spark), ledger, market, covariates=covariates
    )
    return _fit_predict_ridge(features).select(
        *ROW_KEYS, *covariates.drop(*ROW_KEYS).columns, "prediction", "actual"
    )


def many_level_stack(spark: SparkSession, landing: str) -> DataFrame:
    """Score all rows with a ridge stack that adds per-ticker week of year and analyst firm as categorical features."""
    labelled = materialize_to_parquet(
        assign_splits(_build_season_and_firm_features(spark, landing)), "labelled"
    )
    stack = Stack.fit(Ridge(), filter_training_rows(labelled))
    n_levels = count_levels(
        stack.scaling.encode(filter_training_rows(labelled))
    ).count()
    n_inputs = (
        lit(len(stack.scaling.features) + n_levels).cast("long").alias("n_inputs")
    )
    return stack.predict(labelled).select(
        *ROW_KEYS, "season", "firm", n_inputs, "prediction", "actual"
    )


def crossed_level_stack(spark: SparkSession, landing: str) -> DataFrame:
    """Extend :func:`many_level_stack` by backfitting a second high-cardinality feature: per-firm week of year."""
    firm_season = format_string("%s/%02d", "firm", weekofyear("week_end"))
    features = _build_season_and_firm_features(spark, landing).withColumn(
        "firm_season", firm_season
    )
    return _fit_predict_ridge(features).select(
        *ROW_KEYS, "season", "firm", "firm_season", "prediction", "actual"
    )


def saved_stack_scoring(spark: SparkSession, landing: str) -> DataFrame:
    """Score pending rows with the ten standard regressors and an MLlib model, both in memory and after reloading."""
    workspace = create_temp_workspace(spark)
    model_dir = new_temp_path(spark, "stacks")
    features = build_features(workspace, *_read_ledger_and_market(spark, landing))
    stacks = fit_stacks(
        workspace,
        model_dir,
        standard_regressors() | {"supplied": LinearRegression(regParam=0.01)},
    )
    pending = checkpoint(
        assign_splits(features).filter("split_name = 'pending'").hint("rebalance")
    )
    predictions = score_with_each(stacks, pending).selectExpr(
        "model", *ROW_KEYS, "prediction AS fitted_prediction"
    )
    return predictions.join(score_pending(workspace, model_dir), ["model", *ROW_KEYS])


def custom_forecaster_run(spark: SparkSession, landing: str) -> DataFrame:
    """Build, refresh and score a ledger with a fourth forecaster. ``is_new`` flags rows added by the refresh."""
    workspace = create_temp_workspace(spark)
    store = read_landed(spark, landing, "weekly_store")
    adopt_orders(workspace, read_landed(spark, landing, "order_cache"))
    forecasters = standard_forecasters() | {"trend": RefitForecaster(LinearTrend)}
    build_ledger(
        workspace,
        store.filter(col("week_end") < FIRST_RUN.date()),
        FIRST_RUN,
        forecasters=forecasters,
    )
    ledger = refresh_ledger(workspace, store, RUN_TIME, forecasters=forecasters)

    predictions = _fit_predict_ridge(
        build_features(workspace, ledger, read_landed(spark, landing, "market_store"))
    )
    pending = predictions.filter("actual IS NULL").select("entry_id", "prediction")
    is_new = (col("run_ts") == RUN_TIME).alias("is_new")
    return ledger.join(pending, "entry_id", "left").select(
        "ticker", "week_end", *forecast_columns(ledger), "actual", is_new, "prediction"
    )


def forecaster_swap(spark: SparkSession, landing: str) -> DataFrame:
    """Remove one forecaster from the ledger, backfill another and rescore the pending rows."""
    workspace = _create_seeded_workspace(spark, landing)
    store = read_landed(spark, landing, "weekly_store")
    ledger = change_forecasters(
        workspace,
        store,
        add={"trend-v2": RefitForecaster(LinearTrend)},
        retire=["auto"],
    )
    return _fit_predict_ridge(
        build_features(workspace, ledger, workspace.market.read())
    ).selectExpr(
        "ticker",
        "week_end",
        "sarima_pred",
        "sequence_pred",
        "`trend-v2_pred` AS added_pred",
        "actual",
        "IF(actual IS NULL, prediction, NULL) AS prediction",
    )


def stacked_forecast(spark: SparkSession, landing: str) -> DataFrame:
    """Forecast each ticker's pending week using the regressor with the best cross-validation score."""
    workspace = _create_seeded_workspace(spark, landing)
    return forecast_from_ledger(workspace, workspace.root, RUN_DATE)


def weekly_full_run(spark: SparkSession, landing: str) -> DataFrame:
    """Run the full weekly pipeline and return the published forecasts joined with each ticker's last close."""
    workspace = _create_seeded_workspace(spark, landing)
    output_dir = new_temp_path(spark, "published")
    adopt_prices(workspace, read_landed(spark, landing, "weekly_store"))
    adopt_orders(workspace, read_landed(spark, landing, "order_cache"))
    run_week(workspace, landing, output_dir, RUN_TIME)

    last_close = last_known("weekly_close", "week_end").alias("last_close")
    return (
        read_document(spark, f"{output_dir}/{DOCUMENT_NAME}")
        .join(workspace.forecasts.read().drop("prediction"), "ticker")
        .join(
            workspace.prices.read().groupBy("ticker").agg(last_close), "ticker", "left"
        )
        .select(
            "ticker", "week_end", "last_close", "prediction_date", "model", "prediction"
        )
    )


def _read_ledger_and_market(
    spark: SparkSession, landing: str
) -> tuple[DataFrame, DataFrame]:
    return read_landed(spark, landing, "forecast_ledger"), read_landed(
        spark, landing, "market_store"
    )


def _create_seeded_workspace(spark: SparkSession, landing: str) -> Workspace:
    workspace = create_temp_workspace(spark)
    ledger, market = _read_ledger_and_market(spark, landing)
    adopt_ledger(workspace, ledger)
    adopt_market(workspace, market)
    return workspace


def _load_labelled_rows(spark: SparkSession, landing: str) -> DataFrame:
    return assign_splits(build_feature_rows(*_read_ledger_and_market(spark, landing)))


def _load_training_rows(spark: SparkSession, landing: str) -> DataFrame:
    return checkpoint(filter_training_rows(_load_labelled_rows(spark, landing)))


def _build_season_and_firm_features(spark: SparkSession, landing: str) -> DataFrame:
    ledger, market = _read_ledger_and_market(spark, landing)
    covariates = season_and_firm_features(
        ledger,
        parse_recommendations(read_landed(spark, landing, "analyst_grades"), "firm"),
    )
    return build_features(
        create_temp_workspace(spark), ledger, market, covariates=covariates
    )


def _fit_predict_ridge(features: DataFrame) -> DataFrame:
    labelled = checkpoint(assign_splits(features))
    return Stack.fit(Ridge(), filter_training_rows(labelled)).predict(labelled)


def _predict_pending(
    spark: SparkSession, landing: str, regressor: Regressor
) -> DataFrame:
    labelled = checkpoint(_load_labelled_rows(spark, landing))
    predictions = Stack.fit(regressor, filter_training_rows(labelled)).predict(
        labelled.filter("split_name = 'pending'")
    )
    return predictions.select(*ROW_KEYS, "prediction")


def _predict_this_year(
    spark: SparkSession, landing: str, regressor: Regressor
) -> DataFrame:
    complete_rows = checkpoint(
        _load_labelled_rows(spark, landing).filter("n_missing = 0")
    )
    is_this_year = col("week_end") >= YEAR_START
    return Stack.fit(
        regressor, filter_training_rows(complete_rows).filter(~is_this_year)
    ).predict(complete_rows.filter(is_this_year))
