"""Genetic search for each series' best combination of transform, model and look-back span.

A genome is three indexes into :data:`TRANSFORMS`, :data:`MODELS` and :data:`SPANS`. Each generation explodes a
series' offspring into rows, scores them with SQL expressions and aggregates the fittest back into one row. The
rows stay partitioned by ticker throughout, so all generations run without another shuffle. Random choices are
derived from hashes of the ticker and the seed, which makes the search deterministic.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, first, reverse, sort_array, struct

from fridaycast.defaults import MOVING_AVERAGE_WEEKS, SEASON_WEEKS, SEED
from fridaycast.forecasting.auto import SCORE_DECIMALS
from fridaycast.forecasting.backtest import series_as_arrays
from fridaycast.functions.numbers import array_mean

# (forward, inverse) SQL pairs: the model input at index i, and the close implied by the prediction `guess` at t.
TRANSFORMS = {
    "level": ("get(closes, i)", "guess"),
    "log": ("ln(get(closes, i))", "exp(guess)"),
    "difference": ("get(closes, i) - get(closes, i - 1)", "get(closes, t - 1) + guess"),
    "growth": (
        "try_divide(get(closes, i), get(closes, i - 1))",
        "get(closes, t - 1) * guess",
    ),
    "seasonal_difference": (
        f"get(closes, i) - get(closes, i - {SEASON_WEEKS})",
        f"get(closes, t - {SEASON_WEEKS}) + guess",
    ),
}

# SQL for each model's one-step prediction from `seen`, the last `span` transformed values.
MODELS = {
    "last": "seen[span - 1]",
    "mean": "aggregate(seen, 0D, (total, value) -> total + value) / span",
    "median": "(sort_array(seen)[(span - 1) DIV 2] + sort_array(seen)[span DIV 2]) / 2",
    "smoothing": "aggregate(seen, seen[0], (level, value) -> level + (value - level) * 2 / (span + 1))",
    "seasonal": "seen[0]",
    "drift": "seen[span - 1] + (seen[span - 1] - seen[0]) / (span - 1)",
}

SPANS = (2, 3, 4, 5, 8, 13, 26, SEASON_WEEKS)

GENE_SIZES = f"array({len(TRANSFORMS)}, {len(MODELS)}, {len(SPANS)})"
LAST_VALUE_GENOME = "array(0, 0, 0)"


def evolve_models(
    series: DataFrame,
    n_generations: int = 4,
    n_validations: int = 2,
    population_size: int = 12,
    n_survivors: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Return each series' fittest genome and its ``forecast`` for the pending week.

    Fitness is ``validation_mae`` over the last week and the ``n_validations`` weeks before it. The initial population
    includes the last-value baseline and selection is elitist, so the result never scores worse than that baseline.
    Series too short to validate fall back to a moving average, with a null ``validation_mae``.
    """

    def random_index_sql(n_choices: str, *salt: object) -> str:
        return f"int(pmod(xxhash64(ticker, {seed}, child, {', '.join(map(str, salt))}), {n_choices}))"

    def build_offspring_sql(gene_sql: str) -> str:
        return f"transform(sequence(1, {population_size}), child -> transform({GENE_SIZES}, (choices, gene) -> {gene_sql}))"

    initial_genomes_sql = f"array_union(array({LAST_VALUE_GENOME}), {build_offspring_sql(random_index_sql('choices', 0, 'gene'))})"
    fittest_df = _select_fittest(
        series_as_arrays(series), initial_genomes_sql, n_validations, n_survivors
    )
    for generation in range(1, n_generations + 1):
        # Uniform crossover: each gene comes from an independently sampled survivor, except one mutated gene per child.
        crossover_sql = f"fittest[{random_index_sql('size(fittest)', generation, 'gene', 1)}].genome[gene]"
        gene_sql = f"IF(gene = {random_index_sql('3', generation)}, {random_index_sql('choices', generation, 'gene', 2)}, {crossover_sql})"
        fittest_df = _select_fittest(
            fittest_df,
            f"array_union(fittest.genome, {build_offspring_sql(gene_sql)})",
            n_validations,
            n_survivors,
        )

    best_df = fittest_df.selectExpr(
        "ticker",
        "last_week",
        "closes",
        "IF(fittest[0].unfit, NULL, fittest[0]) AS winner",
    )
    fallback = array_mean(F.slice(reverse("closes"), 1, MOVING_AVERAGE_WEEKS))
    return best_df.withColumn("fallback", fallback).selectExpr(
        "ticker",
        "date_add(last_week, 7) AS week_end",
        f"IF(winner IS NULL, 'level', array{tuple(TRANSFORMS)}[winner.genome[0]]) AS transform",
        f"IF(winner IS NULL, 'mean', array{tuple(MODELS)}[winner.genome[1]]) AS model",
        f"IF(winner IS NULL, {MOVING_AVERAGE_WEEKS}, array{SPANS}[winner.genome[2]]) AS span",
        "winner.mae AS validation_mae",
        "coalesce(winner.forecast, fallback) AS forecast",
    )


def _select_fittest(
    series: DataFrame, genomes_sql: str, n_validations: int, n_survivors: int
) -> DataFrame:
    """Score each series' genomes and keep the best in ``fittest``. Trial 0 forecasts the pending week."""
    forward_sql, inverse_sql = (
        _build_case_sql("genome[0]", branches) for branches in zip(*TRANSFORMS.values())
    )
    trials_df = (
        series.selectExpr(
            "ticker", "last_week", "closes", f"explode({genomes_sql}) AS genome"
        )
        .selectExpr("*", f"explode(sequence(0, {n_validations + 1})) AS trial")
        .selectExpr(
            "*", "size(closes) - trial AS t", f"array{SPANS}[genome[2]] AS span"
        )
        .selectExpr(
            "*",
            f"array_compact(transform(sequence(t - span, t - 1), i -> {forward_sql})) AS seen",
        )
        .selectExpr(
            "*",
            f"IF(size(seen) = span, {_build_case_sql('genome[1]', MODELS.values())}, NULL) AS guess",
        )
        .selectExpr("*", f"{inverse_sql} AS forecast", "get(closes, t) AS actual")
        .withColumn("closes", expr("IF(trial = 0, closes, NULL)"))
    )
    scored_df = trials_df.groupBy("ticker", "last_week", "genome").agg(
        first("closes", ignorenulls=True).alias("closes"),
        expr("count_if(abs(forecast) < double('inf')) < count(*) AS unfit"),
        expr(f"round(avg(abs(forecast - actual)), {SCORE_DECIMALS}) AS mae"),
        expr("min_by(forecast, trial) AS forecast"),
    )
    ranked_genomes = sort_array(
        collect_list(struct("unfit", "mae", "genome", "forecast"))
    )
    return scored_df.groupBy("ticker", "last_week").agg(
        first("closes").alias("closes"),
        F.slice(ranked_genomes, 1, n_survivors).alias("fittest"),
    )


def _build_case_sql(index_sql: str, branches: Iterable[str]) -> str:
    return f"CASE {index_sql} {' '.join(f'WHEN {index} THEN {sql}' for index, sql in enumerate(branches))} END"
