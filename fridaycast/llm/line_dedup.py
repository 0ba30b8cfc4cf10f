"""Deduplicate runs of consecutive lines using a suffix array over line ids.

A unique line cannot be part of a repeat, so unique lines split each document into *candidate runs* of repeated lines.
Exact duplicates of an earlier candidate are removed in full, and one suffix array is built over the distinct ones.
Adjacent suffixes with a common prefix form an LCP interval, which holds all occurrences of one run. The deepest
interval in which a suffix is not the earliest gives its longest earlier match, and the maximal matches are removed.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    expr,
    flatten,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from fridaycast.llm.documents import doc_id_from_key, select_keyed_texts
from fridaycast.llm.suffix_array import (
    SUFFIX_KEY_COLUMNS,
    find_longest_earlier_matches,
    build_suffix_array,
)
from fridaycast.llm.tables import salted_join, saved

# Blank lines stay attached to the preceding line, so they neither count towards a run nor interrupt one.
LINE_BREAK_PATTERN = r"\n(?=[^\S\n]*+\S)"
WHITESPACE = " \t\n\v\f\r"
LINE_ID_BYTES = 16


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 100
) -> DataFrame:
    """Remove runs of lines that occur earlier and have at least ``min_lines`` lines or ``min_chars`` characters.

    By default every repeated run is removed, even one short line such as a footer. Raise ``min_lines`` to keep those.

    An occurrence is earlier if it starts in a document with a smaller id, or on a previous line of the same document.
    Occurrences may overlap, never cross documents, and are matched against the original input. Lines are compared
    with leading and trailing whitespace trimmed.

    Returns one row per input row with ``doc_id``, ``n_lines``, the maximal removed ``spans`` of line numbers, and the
    remaining ``text``. ``runs`` lists the repeats that make up the spans: each is the longest contiguous match with
    earlier lines, and includes the ``source_id`` and ``source_line`` of an earlier occurrence.

    Null, empty and blank texts count as one line that is never a duplicate; a null text is returned as an empty string.
    Texts are never truncated. Duplicate rows are treated as one document and are not deduplicated against each other.
    Null ids sort last, other columns are ignored regardless of name, and empty input returns no rows.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    doc_lines = select_keyed_texts(docs).select(
        "doc_id", "doc_key", split("text", LINE_BREAK_PATTERN).alias("lines")
    )
    candidates = _find_candidate_runs(doc_lines).filter(
        (size("ids") >= min_lines) | (col("n_chars") >= min_chars)
    )
    candidates = saved(
        candidates.withColumn(
            "digest", _digest(array_join(transform("ids", F.hex), ""))
        ),
        "stretches",
    )

    position = struct("doc_key", "first_line")
    first_occurrences = candidates.groupBy("digest").agg(
        F.min(position).alias("earliest"), count("*").alias("n_rows")
    )
    with_earliest = salted_join(
        candidates, first_occurrences, ["digest"], ["doc_key", "first_line"]
    )
    exact_duplicates = with_earliest.filter(position != col("earliest")).select(
        *_run_columns(position, size("ids"), col("earliest"))
    )
    distinct_runs = with_earliest.filter(position == col("earliest")).select(
        "doc_key", "first_line", "ids", "chars"
    )
    distinct_runs = saved(
        distinct_runs.withColumn("sequence", monotonically_increasing_id()),
        "distinct-stretches",
    )

    removals = _keep_maximal_runs(
        exact_duplicates.union(_find_repeated_runs(distinct_runs, min_lines, min_chars))
    )
    with_spans = doc_lines.join(removals, "doc_key", "left")
    with_spans = with_spans.withColumns(
        {name: coalesce(name, array()) for name in ("spans", "runs")}
    )
    retained_slices = zip_with(
        array_prepend(col("spans.end"), 0),
        array_append(col("spans.start"), size("lines")),
        lambda start, end: F.slice("lines", start + 1, end - start),
    )
    text = array_join(flatten(retained_slices), "\n")
    return with_spans.select(
        "doc_id",
        size("lines").cast("long").alias("n_lines"),
        "spans",
        text.alias("text"),
        "runs",
    )


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace. btrim() scans the whole line, so it is only applied to the few lines that need it."""
    is_padded = reduce(
        or_, (line.startswith(space) | line.endswith(space) for space in WHITESPACE)
    )
    return when(is_padded, btrim(line, lit(WHITESPACE))).otherwise(line)


def _digest(text: Column) -> Column:
    return substring(unhex(sha2(text, 256)), 1, LINE_ID_BYTES)


def _run_columns(position: Column, n_lines: Column, source: Column) -> list[Column]:
    start = position["first_line"]
    source_cols = [
        doc_id_from_key(source["doc_key"]).alias("source_id"),
        source["first_line"].alias("source_line"),
    ]
    return [
        position["doc_key"].alias("doc_key"),
        start.alias("start"),
        (start + n_lines).alias("end"),
        *source_cols,
    ]


def _keep_maximal_runs(runs: DataFrame) -> DataFrame:
    """Drop runs contained in another run, and return each document's sorted ``runs`` and their merged ``spans``."""
    preceding_window = (
        Window.partitionBy("doc_key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    maximal_runs = runs.withColumn("reach", F.max("end").over(preceding_window)).filter(
        "reach IS NULL OR end > reach"
    )
    runs_by_doc = maximal_runs.groupBy("doc_key").agg(
        sort_array(collect_list(struct(*runs.columns[1:]))).alias("runs")
    )
    starts_expr = (
        "filter(runs, (run, i) -> (run.start <= get(runs, i - 1).end) IS NOT TRUE)"
    )
    ends_expr = (
        "filter(runs, (run, i) -> (run.end >= get(runs, i + 1).start) IS NOT TRUE)"
    )
    spans_expr = f"zip_with({starts_expr}, {ends_expr}, (first, last) -> struct(first.start AS start, last.end AS end))"
    return runs_by_doc.withColumn("spans", expr(spans_expr))


def _find_candidate_runs(doc_lines: DataFrame) -> DataFrame:
    """Return the maximal runs of non-unique lines, with their line ``ids`` and line lengths (``chars``)."""
    lines = doc_lines.select("doc_key", posexplode("lines").alias("number", "line"))
    lines = lines.withColumn("line", _trim_line(col("line"))).filter("line != ''")
    lines = lines.select(
        "doc_key",
        "number",
        _digest(col("line")).alias("id"),
        length("line").alias("chars"),
    )
    lines = saved(lines, "line-ids")
    repeated_ids = saved(
        lines.groupBy("id").agg(count("*").alias("n_rows")).filter("n_rows > 1"),
        "repeated-lines",
    )

    run_id = col("number") - dense_rank().over(
        Window.partitionBy("doc_key").orderBy("number")
    )
    repeated_lines = salted_join(
        lines, repeated_ids, ["id"], ["doc_key", "number"]
    ).withColumn("stretch", run_id)
    return (
        repeated_lines.groupBy("doc_key", "stretch")
        .agg(sort_array(collect_list(struct("number", "id", "chars"))).alias("all"))
        .withColumn(
            "lines",
            expr("filter(all, (line, i) -> i = 0 OR line.number != all[i - 1].number)"),
        )
        .select(
            "doc_key",
            col("lines")[0]["number"].alias("first_line"),
            col("lines.id").alias("ids"),
            col("lines.chars").alias("chars"),
            aggregate("lines.chars", lit(0), lambda total, chars: total + chars).alias(
                "n_chars"
            ),
        )
    )


def _find_repeated_runs(
    candidates: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return the longest run starting at each line that also occurs earlier, if it meets either length threshold."""
    min_length_expr = f"""transform(chars, (first, i) -> array_min(filter(
        sequence(1, {min_lines}),
        n -> n = {min_lines} OR aggregate(slice(chars, i + 1, n), 0, (a, b) -> a + b) >= {min_chars})))"""
    lines = candidates.select(
        "sequence",
        "doc_key",
        "first_line",
        posexplode(expr(min_length_expr)).alias("offset", "least"),
    )
    positions = lines.selectExpr(
        *SUFFIX_KEY_COLUMNS,
        "struct(doc_key, first_line + offset AS first_line, least) AS place",
    )
    suffix_array = build_suffix_array(
        candidates.select("sequence", posexplode("ids").alias("offset", "symbol"))
    )
    matches = find_longest_earlier_matches(
        suffix_array.join(positions, SUFFIX_KEY_COLUMNS), "place"
    ).filter("length >= place.least")
    return matches.select(*_run_columns(col("place"), col("length"), col("source")))
