"""Distributed suffix array, LCP array and LCP intervals over many symbol sequences, built by prefix doubling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    expr,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from fridaycast.llm.tables import salted_join, saved, with_running_total
from fridaycast.operators.ranking import with_row_index
from fridaycast.session import get_target_parallelism

SUFFIX_KEY_COLUMNS = ["sequence", "offset"]

# Branching factor of the LCP interval search: each step splits a depth range into this many subranges.
DEPTH_PARTS = 8


def build_suffix_array(symbols: DataFrame) -> DataFrame:
    """Build a generalised suffix array from one ``symbol`` per ``sequence`` and ``offset``.

    Returns each suffix's zero-based ``position`` in the array and its ``lcp``, the length of its longest common prefix
    with the previous suffix. Suffixes do not cross sequence boundaries, and ties are broken by sequence.
    """
    *levels, final_ranks = _build_rank_levels(symbols)
    suffix_array = with_row_index(final_ranks, "rank", *SUFFIX_KEY_COLUMNS)
    previous = suffix_array.select(
        *(col(name).alias(f"other_{name}") for name in suffix_array.columns)
    )
    neighbours = suffix_array.join(
        previous, col("position") == col("other_position") + 1, "left"
    )

    # Adjacent suffixes with the same final rank are identical. For the rest, compute the LCP by binary lifting: each
    # level whose prefix length fits in both suffixes determines one bit, most significant first.
    is_equal = col("rank") == col("other_rank")
    lcp_bound = when(
        ~is_equal, least("length", "other_length", lit((1 << len(levels)) - 1))
    ).otherwise(0)
    lcp = when(is_equal, col("length")).otherwise(0)
    pair_columns = [*SUFFIX_KEY_COLUMNS, "other_sequence", "other_offset", "position"]
    pairs = saved(
        neighbours.select(*pair_columns, lcp.alias("lcp"), lcp_bound.alias("room")),
        "neighbours",
    )
    extended_pairs = pairs.limit(0)
    for level, ranks in reversed(list(enumerate(levels))):
        active_pairs = extended_pairs.union(
            pairs.filter(shiftright("room", level) == 1)
        )
        extended_pairs = saved(
            _extend_lcp(active_pairs, ranks, 1 << level), "common-prefixes"
        )
    return extended_pairs.union(pairs.filter("room = 0")).select(
        *SUFFIX_KEY_COLUMNS, "position", "lcp"
    )


def find_longest_earlier_matches(suffix_array: DataFrame, order_col: str) -> DataFrame:
    """Find the ``length`` of the longest prefix each suffix shares with a suffix that has a smaller ``order_col``.

    ``source`` is the smallest ``order_col`` value at which that prefix starts. Suffixes without a match are omitted.

    An LCP interval of depth d is a maximal range of the array whose suffixes share d symbols. A suffix's longest
    earlier match has length d if it is the earliest in its interval of depth d + 1, but not in that of depth d. Depth
    ranges are refined top-down. Each row represents an interval at the deep end of its depth range and is kept only
    if it merges with a neighbour within that range, so there are at most two rows per suffix.
    """
    next_lcp = suffix_array.selectExpr("position - 1 AS position", "lcp AS lcp_after")
    intervals = (
        suffix_array.join(next_lcp, "position", "left")
        .fillna(0, "lcp_after")
        .withColumn("depth", lit(1))
    )
    intervals = saved(
        intervals.select("position", "depth", "lcp", "lcp_after", order_col),
        "suffix-array",
    )
    max_position, max_lcp = (
        value or 0 for value in intervals.agg(F.max("position"), F.max("lcp")).first()
    )
    steps = [
        DEPTH_PARTS**power
        for power in range(max_lcp.bit_length())
        if DEPTH_PARTS**power < max_lcp
    ]
    for step in reversed(steps):
        subranges = intervals.withColumn(
            "part", explode(sequence(lit(0), lit(DEPTH_PARTS - 1)))
        )
        shifted = {
            "position": expr(f"position + part * {max_position + 1}L"),
            "depth": expr(f"depth + part * {step}"),
        }
        candidates = subranges.withColumns(shifted).filter(
            "greatest(lcp, lcp_after) >= depth"
        )
        numbered = _with_lcp_interval(
            candidates, f"depth + {step}", DEPTH_PARTS * (max_position + 1)
        )
        merged = numbered.groupBy(col("interval").alias("position")).agg(
            *(
                F.min(name).alias(name)
                for name in ("depth", "lcp", "lcp_after", order_col)
            )
        )
        intervals = saved(
            merged.filter("greatest(lcp, lcp_after) >= depth"), "child-intervals"
        )
        max_position = intervals.agg(F.max("position")).first()[0]

    children = saved(
        _with_lcp_interval(intervals, "depth", max_position + 1), "intervals"
    )
    parents = children.groupBy("interval").agg(
        F.min(order_col).alias("source"), count("*").alias("n_rows")
    )
    matches = salted_join(children, parents, ["interval"], ["position"]).filter(
        col(order_col) != col("source")
    )
    return matches.select(order_col, col("depth").alias("length"), "source")


def _with_lcp_interval(df: DataFrame, depth_expr: str, n_positions: int) -> DataFrame:
    """Add an LCP ``interval`` id. A new interval starts at each row whose LCP is less than ``depth_expr``."""
    flagged = df.withColumn("opens", expr(f"bigint(lcp < {depth_expr})"))
    return with_running_total(flagged, "opens", "position", n_positions, "interval")


def _build_rank_levels(symbols: DataFrame) -> list[DataFrame]:
    """Rank suffixes by their first 2**k symbols at each level k, until distinct suffixes have distinct ranks."""
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    length = (count("*").over(Window.partitionBy("sequence")) - col("offset")).cast(
        "int"
    )
    levels = [_rank_suffixes(symbols.withColumn("length", length), ["symbol"])]
    n_ranks, max_length = levels[0].agg(count_distinct("rank"), F.max("length")).first()
    while (depth := 1 << (len(levels) - 1)) < (max_length or 0):
        next_level = _rank_suffixes(
            levels[-1].withColumn(
                "next", lead("rank", depth, -1).over(sequence_window)
            ),
            ["rank", "next"],
        )
        prev_n_ranks = n_ranks
        n_ranks = next_level.select("rank").distinct().count()
        if n_ranks == prev_n_ranks:
            break
        levels.append(next_level)
    return levels


def _rank_suffixes(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """Replace ``keys`` with an order-preserving integer ``rank``. The join is salted to avoid skew from hot keys."""
    salted = suffixes.withColumn(
        "salt",
        pmod(
            xxhash64(*SUFFIX_KEY_COLUMNS),
            lit(get_target_parallelism(suffixes.sparkSession)),
        ),
    )
    sorted_keys = (
        salted.select(*keys, "salt")
        .distinct()
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys, "salt")
    )
    numbered = sorted_keys.withColumn("number", monotonically_increasing_id())
    key_ranks = numbered.select(
        *keys, "salt", F.min("number").over(Window.partitionBy(*keys)).alias("name")
    )
    return saved(
        salted.join(key_ranks, [*keys, "salt"]).select(
            *SUFFIX_KEY_COLUMNS, "length", col("name").alias("rank")
        ),
        "ranks",
    )


def _extend_lcp(pairs: DataFrame, ranks: DataFrame, depth: int) -> DataFrame:
    """Add ``depth`` to the ``lcp`` of the pairs whose next ``depth`` symbols have the same rank."""
    joined = pairs
    eligible_ranks = ranks.filter(col("length") >= depth)
    for prefix in ("", "other_"):
        lookup = eligible_ranks.select(*SUFFIX_KEY_COLUMNS, "rank").toDF(
            f"{prefix}sequence", "at", f"{prefix}rank"
        )
        joined = joined.withColumn("at", col(f"{prefix}offset") + col("lcp"))
        joined = joined.join(lookup, [f"{prefix}sequence", "at"], "left")
    lcp = col("lcp") + when(col("rank") == col("other_rank"), depth).otherwise(0)
    return joined.withColumn("lcp", lcp).select(*pairs.columns)
