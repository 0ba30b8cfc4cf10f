"""Queries that run each corpus operator with its production settings, as functions of ``(spark, data_dir)``.

``data_dir`` contains the Parquet tables ``documents``, ``benchmark``, ``labels`` and ``embeddings``. Each query covers
every document or vector and replaces long values with digests so that two runs are cheap to compare.
"""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    crc32,
    get,
    lit,
    lower,
    lpad,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
)

from fridaycast.llm.decontamination import find_contamination
from fridaycast.llm.documents import text_or_empty
from fridaycast.llm.exact_dedup import find_exact_duplicates
from fridaycast.llm.licence_templates import standard_templates
from fridaycast.llm.licences import scan_licences
from fridaycast.llm.line_dedup import remove_repeated_lines
from fridaycast.llm.mixing import Mixture, round_robin_weights
from fridaycast.llm.pii import find_pii, fit_tagger
from fridaycast.llm.pii_examples import generate_labelled_df
from fridaycast.llm.pii_patterns import PATTERNS
from fridaycast.llm.sharding import write_shards
from fridaycast.llm.simhash import find_near_duplicates
from fridaycast.llm.substring_dedup import remove_repeated_substrings
from fridaycast.llm.tables import total_span_length, salted_join, saved
from fridaycast.llm.token_counts import (
    chars_within,
    index_prefixes,
    load_tokenizer,
    n_tokens,
)
from fridaycast.llm.toxicity import fit_toxicity, score_toxicity
from fridaycast.llm.vector_codes import fit_codebooks
from fridaycast.llm.whitening import fit_whitening_transform
from fridaycast.session import new_temp_path

N_FOLDS = 5
N_SHARDS = 40
SOURCE_WEIGHTS = (1, 2, 3)
RECORD_HEADER_BYTES = 16
TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document belongs to the fold held out for evaluation."""
    return (crc32(col("doc_id").cast("string")) % N_FOLDS).eqNullSafe(0)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, along with all matching licences."""
    scan_df = scan_licences(
        read_table(spark, data_dir, "documents"), standard_templates(spark)
    )
    return scan_df.select(
        "doc_id",
        "licence",
        "dice",
        size("matches").cast("long").alias("n_licences"),
        array_join(sort_array("matches.licence"), ",").alias("licences"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of the pattern matches."""

    def format_spans(spans_col: str) -> Column:
        return array_join(
            transform(
                spans_col, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("matches", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    pii_df = find_pii(
        read_table(spark, data_dir, "documents"),
        fit_tagger(generate_labelled_df(spark)),
    )
    return pii_df.withColumn(
        "matches", F.filter("spans", lambda span: span.by_pattern)
    ).select(
        "doc_id",
        *map(count_matches, PATTERNS),
        sha2(format_spans("matches"), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return per-document removal counts and a digest of the remaining bytes."""
    deduped_df = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        total_span_length().alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and a digest of the matching item ids."""
    overlap_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold's labels."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a source mixture the same size as the corpus."""
    mixture = Mixture(
        read_table(spark, data_dir, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    )
    return mixture.allocation().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines and summarise the result per document, including its longest duplicate run."""
    deduped_df = remove_repeated_lines(read_table(spark, data_dir, "documents"))
    run_lengths = transform("runs", lambda run: run["end"] - run["start"])
    longest_run = get(
        "runs", array_position(run_lengths, array_max(run_lengths)).cast("int") - 1
    )
    return deduped_df.select(
        "doc_id",
        "n_lines",
        total_span_length().alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("text", 256).alias("kept_sha256"),
        size("runs").cast("long").alias("n_runs"),
        coalesce(array_max(run_lengths), lit(0)).cast("long").alias("longest_run"),
        longest_run["source_id"].alias("longest_source_id"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as shuffled shards balanced by row count and return a manifest of the written rows."""
    shards_df = write_shards(
        read_table(spark, data_dir, "documents"),
        new_temp_path(spark, "shards"),
        N_SHARDS,
    )
    return shards_df.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_HEADER_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def exact_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the retained document in its exact-duplicate group, ignoring whitespace."""
    groups_df = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, whether it exceeds the context window, and how many code points fit."""
    return index_prefixes(
        read_table(spark, data_dir, "documents"), load_tokenizer(TOKENIZER)
    ).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        n_tokens().alias("n_tokens"),
        (n_tokens() > CONTEXT_TOKENS).alias("over_limit"),
        chars_within(CONTEXT_TOKENS).alias("chars_within_limit"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's code, its squared error and the total error for its label. Null labels form one group."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(embeddings_df)
    codes_df = saved(codebooks.encode(embeddings_df, "label"), "codes").withColumn(
        "label", array("label")
    )
    label_stats_df = codes_df.groupBy("label").agg(
        F.sum("error").alias("label_error"), count("*").alias("n_rows")
    )
    digest = sha256(",".join(map(str, codebooks.entries.flat)).encode()).hexdigest()
    return salted_join(
        codes_df, label_stats_df, ["label"], spread_by=["vec_id"]
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per whitened vector component, with the measured error of the overall transform.

    ``deviation`` grows quadratically with the number of vectors. It is null when it exceeds 63 bits, in which case
    the value is only available in the decimal column ``wide_deviation``.
    """
    embeddings_df = read_table(spark, data_dir, "embeddings")
    whitening = fit_whitening_transform(embeddings_df)
    whitened_df = saved(whitening.transform(embeddings_df), "whitened")
    return whitened_df.select("vec_id", "deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(whitening.n).cast("long").alias("n"),
        col("deviation").try_cast("long").alias("deviation"),
        col("col").alias("whitened"),
        get(lit(whitening.explained.tolist()), "pos").alias("explained"),
        lit(whitening.identity_error(whitened_df)).alias("identity_error"),
        col("deviation").alias("wide_deviation"),
    )
