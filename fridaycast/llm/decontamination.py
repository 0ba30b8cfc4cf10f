"""Detect benchmark contamination in a corpus using a set containment join with prefix filtering.

Each sliding window of a benchmark item is a set of word shingles. A document that contains the window contains all of
them, so with shingles ordered by corpus frequency, the prefix filter only needs the window's rarest shingle.
Documents are first filtered to the shingles that occur in the benchmark, which also gives those frequencies. Windows
are then joined to documents on the prefix alone. Length and position filters prune most candidates, and the rest are
verified against the full window. Shingles are compared as strings, so hash collisions cannot cause false positives.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    dense_rank,
    explode,
    explode_outer,
    expr,
    inline,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from fridaycast.llm.documents import drop_documents, select_keyed_texts, text_or_empty
from fridaycast.llm.tables import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    total_span_length,
    salted_join,
    merge_spans,
    saved,
)
from fridaycast.operators.joins import lookup_join

# Split words on non-alphanumeric ASCII characters. Java regexes match an explicit character list faster than ranges.
SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ROW_OVERHEAD_BYTES = 64
CHUNK_WORDS = 512


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shingle_words: int = 5,
) -> DataFrame:
    """Find every ``window_words``-word sequence from a ``benchmark`` item (``item_id``, ``text``) in ``docs``.

    A shorter, non-empty item is treated as a single window. Matching is case-insensitive for A-Z only. Returns one row
    per input row with ``doc_id``, ``doc_key``, ``n_words``, the matched word ``spans``, the matched word count
    ``n_hit``, the matched ``item_ids`` as sorted strings, and ``contaminated``, which is true if at least one word and
    at least ``min_percent`` percent of the words match. ``shingle_words`` only affects performance.

    Null and empty texts have no words and are never contaminated. Long texts are not truncated. Duplicate rows get the
    same result, and duplicate items count once. An item with a null id still matches but is omitted from ``item_ids``.
    An empty benchmark flags no documents, and empty ``docs`` returns no rows.
    """
    texts = select_keyed_texts(docs)
    hits = _find_hits(texts, benchmark, window_words, shingle_words).drop("n_words")
    word_counts = texts.select(
        "doc_id",
        "doc_key",
        size(_split_words(col("text"))).cast("long").alias("n_words"),
    )
    report = word_counts.join(hits, "doc_key", "left").select(
        "doc_id",
        "doc_key",
        "n_words",
        coalesce("spans", array()).alias("spans"),
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )
    return report.withColumn("contaminated", _is_contaminated(min_percent))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    shingle_words: int = 5,
) -> DataFrame:
    """Drop the rows of ``docs`` that :func:`find_contamination` flags as contaminated, preserving all columns."""
    hits = _find_hits(select_keyed_texts(docs), benchmark, window_words, shingle_words)
    contaminated_keys = saved(
        hits.filter(_is_contaminated(min_percent)).select("doc_key"), "contaminated"
    )
    return drop_documents(
        docs,
        broadcast_if_small(
            contaminated_keys, contaminated_keys.count() * ROW_OVERHEAD_BYTES
        ),
    )


def _is_contaminated(min_percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words"))


def _split_words(text: Column) -> Column:
    return array_remove(split(text, SEPARATOR_PATTERN), "")


def _normalized_words() -> Column:
    text = text_or_empty()
    # lower() is much faster than translate(), but would also lowercase non-ASCII letters.
    is_ascii = octet_length(text) == length(text)
    lowercased = when(is_ascii, lower(text)).otherwise(
        translate(text, UPPER_CASE, UPPER_CASE.lower())
    )
    return _split_words(lowercased)


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``shingle`` of ``width`` words, with its ``position``.

    The array is first split into overlapping chunks, so the exploded rows of a long text do not each carry all of it.
    """
    other_columns = df.drop("words").columns
    chunk_starts = f"sequence(1, greatest(size(words), 1), {CHUNK_WORDS})"
    chunk_slices = expr(
        f"transform({chunk_starts}, at -> slice(words, at, {CHUNK_WORDS} + width - 1))"
    )
    chunks = df.select(
        *other_columns, posexplode(chunk_slices).alias("number", "chunk")
    ).filter("size(chunk) >= width")
    return chunks.withColumn(
        "at", expr("explode(sequence(0, size(chunk) - width))")
    ).select(
        *other_columns,
        (col("number") * CHUNK_WORDS + col("at")).alias("position"),
        expr("concat_ws(' ', slice(chunk, at + 1, width))").alias("shingle"),
    )


def _find_hits(
    texts: DataFrame, benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return one row per document that contains at least one benchmark window."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"),
        _normalized_words().alias("words"),
    )
    items = items.withColumn(
        "width", least(size("words"), lit(min(shingle_words, window_words)))
    )
    items = saved(
        items.filter("width > 0").withColumn("item", monotonically_increasing_id()),
        "items",
    )
    item_shingles = _explode_shingles(items)
    vocabulary = item_shingles.select("shingle", "width").distinct()
    vocabulary = saved(
        vocabulary.withColumn("token", monotonically_increasing_id()), "shingles"
    )

    item_tokens = (
        item_shingles.join(vocabulary, ["shingle", "width"])
        .groupBy("item", "item_id", "width")
        .agg(_collect_tokens())
    )
    window_length = least(size("tokens"), window_words - col("width") + 1)
    window_slices = transform(
        sequence(lit(1), size("tokens") - window_length + 1),
        lambda start: F.slice("tokens", start, window_length),
    )
    windows = saved(
        item_tokens.select("item_id", explode(window_slices).alias("window")), "windows"
    )
    runs = saved(_find_token_runs(texts, vocabulary), "token-runs")
    occurrences = saved(
        _find_window_occurrences(runs, windows.select("window").distinct()),
        "occurrences",
    )
    hit_spans = merge_spans(occurrences, ["doc_key", "n_words"]).withColumn(
        "n_hit", total_span_length()
    )
    return hit_spans.join(_collect_matched_items(occurrences, windows), "doc_key")


def _collect_tokens() -> Column:
    return sort_array(collect_set(struct("position", "token")))["token"].alias("tokens")


def _find_token_runs(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Find each document's maximal runs of consecutive benchmark shingles. A match always lies within a single run."""
    total_size = F.sum(octet_length("shingle") + ROW_OVERHEAD_BYTES)
    widths, vocabulary_bytes = vocabulary.agg(
        collect_set("width"), coalesce(total_size, lit(0))
    ).first()
    words = texts.select("doc_key", _normalized_words().alias("words"))
    words = words.withColumn("width", explode(lit(sorted(widths) or [1])))
    shingles = _explode_shingles(
        words.withColumn("n_words", size("words").cast("long"))
    )
    if vocabulary_bytes <= MAX_BROADCAST_BYTES:
        matched_shingles = shingles.join(broadcast(vocabulary.drop("width")), "shingle")
    else:
        matched_shingles = lookup_join(
            shingles, vocabulary.drop("width"), ["shingle"], "doc_key", "inner"
        )
    run_id = col("position") - dense_rank().over(
        Window.partitionBy("doc_key", "width").orderBy("position")
    )
    grouped = matched_shingles.withColumn("run", run_id).groupBy(
        "doc_key", "width", "n_words", "run"
    )
    return grouped.agg(F.min("position").alias("first_word"), _collect_tokens()).drop(
        "run"
    )


def _find_window_occurrences(runs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return every occurrence of a window as a word span in the document."""
    run_keys = ["doc_key", "width", "first_word"]
    runs_with_length = runs.withColumn("run_length", size("tokens"))
    postings = runs_with_length.select(
        *run_keys, "run_length", posexplode("tokens").alias("index", "token")
    )
    token_counts = postings.groupBy("token").agg(count("*").alias("n_rows"))

    window_tokens = windows.select(
        "window", posexplode("window").alias("offset", "token")
    ).join(token_counts, "token", "left")
    rarest_token = F.min(
        struct(coalesce("n_rows", lit(0)).alias("n_rows"), "token", "offset")
    )
    prefixes = (
        window_tokens.groupBy("window")
        .agg(rarest_token.alias("prefix"))
        .select("window", "prefix.*")
        .filter("n_rows > 0")
    )
    prefix_index = prefixes.groupBy("token", "n_rows").agg(
        collect_list(struct("window", "offset")).alias("windows")
    )

    pairs = salted_join(
        postings, saved(prefix_index, "prefixes"), ["token"], ["doc_key", "index"]
    )
    pairs = pairs.select(*run_keys, "run_length", "index", inline("windows"))
    window_length = size("window")
    start_in_run = col("index") - col("offset")
    length_filter = col("run_length") >= window_length
    position_filter = (start_in_run >= 0) & (
        start_in_run + window_length <= col("run_length")
    )
    pairs_by_run = pairs.filter(length_filter & position_filter).groupBy(*run_keys)
    candidates = pairs_by_run.agg(
        collect_list(struct(start_in_run.alias("begin"), "window")).alias("candidates")
    )

    verified = expr(
        "filter(candidates, c -> slice(tokens, c.begin + 1, size(c.window)) = c.window)"
    )
    occurrences = runs.join(candidates, run_keys).select(
        *run_keys, "n_words", inline(verified)
    )
    start = col("first_word") + col("begin")
    end = start + window_length + col("width") - 1
    return occurrences.select(
        "doc_key", "n_words", "window", start.alias("start"), end.alias("end")
    )


def _collect_matched_items(occurrences: DataFrame, windows: DataFrame) -> DataFrame:
    window_counts = occurrences.groupBy("window").agg(count("*").alias("n_rows"))
    items_by_window = (
        windows.groupBy("window")
        .agg(collect_set("item_id").alias("item_ids"))
        .join(window_counts, "window")
    )
    occurrences_with_items = salted_join(
        occurrences.select("doc_key", "window"),
        items_by_window,
        ["window"],
        ["doc_key"],
    )
    doc_items = occurrences_with_items.select(
        "doc_key", explode_outer("item_ids").alias("item_id")
    )
    return doc_items.groupBy("doc_key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
