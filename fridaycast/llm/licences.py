"""Detect licence texts and notices in documents using the Dice coefficient over word bigrams.

The coefficient of two bigram multisets is twice the size of their intersection divided by the sum of their sizes. A
licence may be a whole document or any part of one, so templates are compared with *windows*: sequences of consecutive
words, ignoring line breaks.

A threshold t can be reached only if the sizes are within a factor of (2 - t) / t and the intersection is at least the
lower size bound. These filters prune most templates for a document, and then most positions in it, before any window
is scored. A *hit* is a document bigram that also occurs in the template, and the best windows start and end at hits.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    size,
    sort_array,
    struct,
)

from fridaycast.llm.documents import select_keyed_texts, text_or_empty
from fridaycast.llm.tables import MAX_BROADCAST_BYTES, saved
from fridaycast.operators.joins import lookup_join
from fridaycast.session import get_target_parallelism

WORD_PATTERN = r"[\p{L}\p{N}]+"

# Matches "Copyright (c) 2020" and a short holder name ending a sentence or line. These vary between licence copies.
COPYRIGHT_PATTERN = r"copyright +(?:\(c\)|©|[0-9]{4})[^\n.]{0,80}+(?![^\n.])"

# Spelling variants that are equivalent in licence texts.
SPELLING_REPLACEMENTS = {"licence": "license", "https://": "http://", " & ": " and "}

INDEX_ROW_BYTES = 96
ROUNDING_TOLERANCE = 1e-9

# Bin size, in words, for the range join that finds overlapping windows.
CELL_WORDS = 64

BIGRAM_COLUMNS = ["first", "second"]
TEMPLATE_COLUMNS = [
    "licence",
    "version",
    "threshold",
    "template_size",
    "min_size",
    "max_size",
]


def scan_licences(
    docs: DataFrame, templates: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Find the windows in each text that are similar to one of the ``templates`` (``licence``, ``text``).

    Returns one row per input row with ``doc_id`` and ``matches``. For each ``licence`` found, ``matches`` holds the
    window with the highest ``dice`` coefficient, from word ``start`` (inclusive) to ``end`` (exclusive). Matches are
    sorted by shared bigram count (``common``) descending, so a full licence ranks above a short phrase. The top match's
    ``licence`` and ``dice`` are also returned as columns.

    A template may override ``threshold``. Licences often share wording, so a window is suppressed if a better one
    covers at least half of it. Ties are broken by the longer template and then by licence name. Case, punctuation,
    copyright notices and some spelling variants are ignored, and word offsets refer to the normalised text.

    Null, empty and one-word texts or templates never match, nor do templates with a null licence. Texts of any length
    are processed in full, in linear time. Duplicate rows get the same result, other columns are ignored regardless of
    their names, and an empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    texts = select_keyed_texts(docs)
    index = saved(_build_bigram_index(templates, threshold), "licence-index")
    index_bytes = (
        index.agg(
            F.sum(octet_length(concat(*BIGRAM_COLUMNS, "licence")) + INDEX_ROW_BYTES)
        ).first()[0]
        or 0
    )
    windows = saved(
        _select_best_windows(
            _group_hits_by_tile(_find_hits(texts, index, index_bytes))
        ),
        "licence-windows",
    )

    match = struct("licence", "dice", "common", "start", "end").alias("match")
    best_per_licence = (
        _suppress_overlapping_windows(windows)
        .groupBy("doc_key", "licence")
        .agg(F.min(struct("merit", match)).alias("best"))
    )
    sortable_match = struct(-col("best.match.common"), "best.merit", "best.match")
    doc_matches = best_per_licence.groupBy("doc_key").agg(
        sort_array(collect_list(sortable_match))["match"].alias("matches")
    )
    top_match = get("matches", 0)
    return texts.join(doc_matches, "doc_key", "left").select(
        "doc_id",
        top_match["licence"].alias("licence"),
        top_match["dice"].alias("dice"),
        coalesce("matches", array()).alias("matches"),
    )


def _normalized_words() -> Column:
    text = regexp_replace(lower(text_or_empty()), COPYRIGHT_PATTERN, "")
    for variant, canonical in SPELLING_REPLACEMENTS.items():
        text = replace(text, lit(variant), lit(canonical))
    return regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words")


def _explode_bigrams(tokenized: DataFrame, *keys: str) -> DataFrame:
    """Explode ``words`` into one row per bigram, with ``pos``, ``first``, ``second`` and the bigram count ``size``."""
    n_bigrams = greatest(size("words") - 1, lit(0))
    word_pairs = arrays_zip(
        F.slice("words", 1, n_bigrams), F.slice("words", 2, n_bigrams)
    )
    with_size = tokenized.select(*keys, "words", n_bigrams.alias("size"))
    bigrams = word_pairs.cast("array<struct<first: string, second: string>>")
    return with_size.select(*keys, "size", posexplode(bigrams)).select(
        *keys, "size", "pos", "col.*"
    )


def _build_bigram_index(templates: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index from bigrams to templates, including each template's window size bounds."""
    template_threshold = (
        col("threshold") if "threshold" in templates.columns else lit(None)
    )
    effective_threshold = coalesce(template_threshold, lit(float(threshold))).alias(
        "threshold"
    )
    tokenized = (
        templates.filter(col("licence").isNotNull())
        .select("licence", effective_threshold, _normalized_words())
        .distinct()
    )
    version = row_number().over(
        Window.partitionBy("licence").orderBy("words", "threshold")
    )
    bigrams = _explode_bigrams(
        tokenized.withColumn("version", version), "licence", "version", "threshold"
    )
    bigram_counts = bigrams.groupBy(bigrams.drop("pos").columns).agg(
        count("*").cast("int").alias("in_template")
    )
    max_size_ratio = (2 - col("threshold")) / col("threshold") + ROUNDING_TOLERANCE
    size_bounds = {
        "min_size": ceil(col("size") / max_size_ratio),
        "max_size": floor(col("size") * max_size_ratio),
    }
    return bigram_counts.withColumns(size_bounds).withColumnRenamed(
        "size", "template_size"
    )


def _join_index(bigrams: DataFrame, index: DataFrame, index_bytes: int) -> DataFrame:
    if index_bytes <= MAX_BROADCAST_BYTES:
        return bigrams.join(broadcast(index), BIGRAM_COLUMNS)
    return lookup_join(bigrams, index, BIGRAM_COLUMNS, "doc_key", "inner")


def _find_hits(texts: DataFrame, index: DataFrame, index_bytes: int) -> DataFrame:
    """Return the ``pos`` of each hit, for the templates that share enough bigrams with the text.

    A bigram counts at most as many times as it occurs in the template. ``rival`` is the position of the occurrence
    that many repeats earlier: a window that includes it does not count this hit. ``is_rival`` flags hits that are the
    ``rival`` of a later hit within the maximum window size.
    """
    bigrams = _explode_bigrams(texts.select("doc_key", _normalized_words()), "doc_key")
    matched_bigrams = _join_index(
        bigrams, index.select(BIGRAM_COLUMNS).distinct(), index_bytes
    ).repartition("doc_key")
    postings = matched_bigrams.groupBy("doc_key", *BIGRAM_COLUMNS).agg(
        sort_array(collect_set("pos")).alias("places")
    )
    with_match_count = postings.withColumn(
        "n_known", F.sum(size("places")).over(Window.partitionBy("doc_key"))
    )
    pairs = _join_index(with_match_count, index, index_bytes).filter(
        "n_known >= min_size"
    )

    intersection_size = F.sum(least(size("places"), "in_template")).over(
        Window.partitionBy("doc_key", "licence", "version")
    )
    hits = """transform(places, (pos, i) -> struct(
        pos AS pos,
        coalesce(get(places, i - in_template), -1) AS rival,
        (get(places, i + in_template) - pos <= max_size) IS TRUE AS is_rival))"""
    candidates = pairs.withColumn("common", intersection_size).filter(
        "common >= min_size"
    )
    return candidates.select("doc_key", *TEMPLATE_COLUMNS, inline(expr(hits)))


def _group_hits_by_tile(hits: DataFrame) -> DataFrame:
    """For each ``tile`` of ``max_size`` words, collect the sorted ``hits`` that a window starting in it could include.

    Tiles with too few hits are dropped. Tile size is bounded by template size, so a long text is split across tasks.
    """
    tile_id = expr("pos DIV max_size")
    tiled = hits.withColumn("tile", explode(array(tile_id - 1, tile_id))).filter(
        "tile >= 0"
    )
    repartitioned = tiled.repartition(
        get_target_parallelism(hits.sparkSession), "doc_key", "licence", "tile"
    )
    return (
        repartitioned.groupBy("doc_key", *TEMPLATE_COLUMNS, "tile")
        .agg(
            sort_array(collect_list(struct("pos", "rival", "is_rival"))).alias("hits"),
            expr("count_if(rival < tile * max_size) AS common"),
        )
        .filter("common >= min_size")
    )


def _select_best_windows(tiles: DataFrame) -> DataFrame:
    """Select the best window by ``merit`` that meets the threshold, per template and bucket of start positions.

    Buckets are half the template size. Extending a window to include a hit immediately before it can only improve its
    score, unless that exceeds the bigram's count in the template, so most hits can be skipped as start positions.
    """
    is_left_maximal = "(get(hits, i - 1).pos = first.pos - 1 AND NOT get(hits, i - 1).is_rival) IS NOT TRUE"
    has_min_hits = "get(hits, int(i + min_size - 1)).pos < first.pos + max_size"
    counted_hits = "filter(hits, hit -> hit.pos >= first.pos AND hit.rival < first.pos)"
    window = "struct(2 * (n + 1) / (last.pos + 1 - first.pos + template_size), n + 1, first.pos, last.pos + 2)"
    best_window = f"array_max(transform({counted_hits}, (last, n) -> {window}))"
    is_candidate_start = (
        f"first.pos DIV max_size = tile AND {is_left_maximal} AND {has_min_hits}"
    )
    windows = (
        f"transform(hits, (first, i) -> IF({is_candidate_start}, {best_window}, NULL))"
    )
    scored = tiles.selectExpr(
        "doc_key", *TEMPLATE_COLUMNS, f"inline({windows}) AS (dice, common, start, end)"
    )

    sort_key = struct(
        -col("dice"), -col("template_size"), "licence", "version", "start"
    ).alias("merit")
    matches = scored.filter("dice >= threshold")
    by_start_bucket = matches.groupBy(
        "doc_key", "licence", "version", expr("2 * start DIV template_size")
    )
    best_per_bucket = by_start_bucket.agg(
        F.min(struct(sort_key, "dice", "common", "start", "end")).alias("best")
    )
    return best_per_bucket.select("doc_key", "licence", "best.*")


def _suppress_overlapping_windows(windows: DataFrame) -> DataFrame:
    """Drop each window that is at least half covered by a better one (non-maximum suppression).

    Such an overlap always includes the window's midpoint, so the midpoint's bin serves as a join key.
    """
    bins = expr(
        f"explode(sequence(start DIV {CELL_WORDS}, end DIV {CELL_WORDS})) AS other_cell"
    )
    other_windows = windows.select(
        bins, struct("doc_key", "merit", "start", "end").alias("other")
    )
    join_condition = f"""doc_key = other.doc_key AND (start + end) DIV {2 * CELL_WORDS} = other_cell AND other.merit < merit
        AND 2 * (least(end, other.end) - greatest(start, other.start)) >= end - start"""
    return windows.join(other_windows, expr(join_condition), "left_anti")
