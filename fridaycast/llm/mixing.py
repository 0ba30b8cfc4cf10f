"""Mix sources to target weights using capped water-filling.

Each source is allocated a weighted share of a word budget, capped at ``max_epochs`` times its own size. Budget that
a capped source cannot fill is redistributed to the others by weight. All of a source's documents are then repeated
once per full epoch, and the remaining fractional epoch is sampled in a seeded order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    octet_length,
    regexp_count,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from fridaycast.llm.documents import doc_key, text_or_empty
from fridaycast.llm.tables import MAX_BROADCAST_BYTES, salted_join, saved
from fridaycast.operators.ranking import with_row_index

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
PLAN_ROW_BYTES = 128

# Takes one row per ``source``, with its ``source_size``, and adds a ``weight`` column.
WeightFn = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: dict[str | None, float]) -> WeightFn:
    """Assign weights by source name. Unlisted sources are excluded from the mix."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def round_robin_weights(weights: Sequence[float]) -> WeightFn:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_index = (col("position") % len(weights)).cast("int")
        indexed = with_row_index(sources, asc_nulls_last("source"))
        return indexed.withColumn(
            "weight", lit([float(weight) for weight in weights])[weight_index]
        ).drop("position")

    return assign_weights


class Mixture:
    """A sampling plan that sets how many copies of each row of ``docs`` bring every ``source`` near its word target.

    The budget is ``budget_share`` times the corpus word count. If it exceeds the combined caps, every weighted source
    is filled to its cap. A source deviates from its target by at most half a document, and documents are never split.

    Rows with a null source are grouped as one source. Null and blank texts have no words and are repeated with the
    rest of their source; a source with no words is included once. Duplicate rows each count, and get the same number
    of copies. The mix is deterministic for the same rows and seed, and empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight_fn: WeightFn,
        max_epochs: int = 3,
        budget_share: float = 1.0,
        seed: int = 42,
    ):
        self._docs = docs
        self._draw = xxhash64(lit(seed), doc_key()).alias("draw")
        word_count = (
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size")
        )
        self._sizes = saved(
            docs.select("doc_id", _source_key(), self._draw, word_count), "sizes"
        )

        totals = self._sizes.groupBy("source_key").agg(
            F.sum("size").alias("source_size"), count("*").alias("n_rows")
        )
        sources = saved(
            weight_fn(totals.withColumn("source", col("source_key.source"))), "sources"
        )
        plan_bytes = F.sum(coalesce(octet_length("source"), lit(0)) + PLAN_ROW_BYTES)
        n_words, self._plan_bytes = (
            value or 0
            for value in sources.agg(F.sum("source_size"), plan_bytes).first()
        )
        targets = water_fill(sources.drop("source"), budget_share * n_words, max_epochs)
        self._plan = saved(self._with_repetitions(targets), "mix-plan")

    def allocation(self) -> DataFrame:
        """Return each row's allocation.

        The columns are ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``
        (the number of words sampled).
        """
        rows = self._join(self._sizes, self._plan).withColumn("copies", _copy_count())
        sampled_words = (col("copies") * col("size")).alias("taken")
        return rows.select(
            "doc_id",
            "source_key.source",
            "size",
            "source_size",
            "target",
            "copies",
            sampled_words,
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset: each input row, with all its columns, repeated by its copy count."""
        rows = self._join(
            self._docs.select(struct("*").alias("row"), _source_key(), self._draw),
            self._plan,
        )
        return rows.select("row", explode(array_repeat(lit(0), _copy_count()))).select(
            "row.*"
        )

    def _with_repetitions(self, targets: DataFrame) -> DataFrame:
        """Add each source's full ``epochs`` and ``last_draw``, the hash cutoff for sampling its fractional epoch.

        A source of n rows is split by hash range into about sqrt(n) buckets. Running word totals are computed across
        buckets and then within them, so no window partition exceeds about sqrt(n) rows, however large the source is.
        """
        full_epochs = coalesce(
            floor(try_divide("target", "source_size")), (col("weight") > 0).cast("long")
        )
        sources = targets.withColumn("epochs", full_epochs.cast("int"))
        bucket = floor((col("draw") / 2.0**64 + 0.5) * sqrt("n_rows")).alias("cell")
        remaining_words = (col("target") - col("epochs") * col("source_size")).alias(
            "owed"
        )
        rows = (
            self._join(self._sizes, sources)
            .select("source_key", bucket, remaining_words, "draw", "size")
            .filter("owed > 0")
        )

        buckets = rows.groupBy("source_key", "cell").agg(F.sum("size").alias("size"))
        buckets = buckets.select(
            "source_key",
            "cell",
            _words_before(["source_key"], "cell").alias("before_cell"),
        )
        sizes_by_hash = rows.groupBy("source_key", "cell", "owed", "draw").agg(
            F.sum("size").alias("size")
        )
        midpoint = (
            col("before_cell")
            + _words_before(["source_key", "cell"], "draw")
            + col("size") / 2
        )
        sampled = (
            sizes_by_hash.join(buckets, ["source_key", "cell"])
            .withColumn("midpoint", midpoint)
            .filter("midpoint < owed")
        )
        return sources.join(
            sampled.groupBy("source_key").agg(F.max("draw").alias("last_draw")),
            "source_key",
            "left",
        )

    def _join(self, df: DataFrame, sources: DataFrame) -> DataFrame:
        if self._plan_bytes <= MAX_BROADCAST_BYTES:
            return df.join(broadcast(sources), "source_key")
        return salted_join(df, sources, ["source_key"], ["draw"])


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count, computed from its ``weight`` and ``source_size``.

    Sources above their cap at the current level (words per unit weight) are clamped, and the level is raised to
    distribute the remaining budget among the others. This repeats until an iteration clamps no new source.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, n_clamped = 0.0, None
    while True:
        is_clamped = weight * level > cap
        stats = sources.agg(
            count_if(is_clamped).alias("n_clamped"),
            F.sum(when(is_clamped, cap).otherwise(0)).alias("clamped_words"),
            F.sum(when(~is_clamped, weight)).alias("free_weight"),
            count_if(weight.isNull() | weight.isNaN() | (weight < 0)).alias(
                "n_invalid"
            ),
        ).first()
        if stats.n_invalid:
            raise ValueError("Every source needs a weight of zero or more")
        if stats.n_clamped == n_clamped or not stats.free_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(level, (budget - stats.clamped_words) / stats.free_weight)
        n_clamped = stats.n_clamped


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("source_key")


def _copy_count() -> Column:
    return col("epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)


def _words_before(partition_cols: list[str], order_col: str) -> Column:
    return F.sum("size").over(
        Window.partitionBy(*partition_cols).orderBy(order_col)
    ) - col("size")
