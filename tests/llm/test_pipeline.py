from collections import Counter

import pytest

import corpus_pipeline
from fridaycast.llm.tables import saved
from tests.llm.corpora import documents, edge_case_docs, random_text, to_sorted_tuples
from tests.llm.test_decontamination import make_benchmark_df
from tests.llm.test_toxicity import make_labels_df, make_message

COPY, CONTAMINATED = 400, 401
ROWS = [
    *((n, make_message(n)) for n in range(300)),
    (COPY, make_message(1) + " "),
    (CONTAMINATED, random_text(30, 777)),
    *edge_case_docs(),
]
SOURCES = [
    ("web", "web", "web", "web", "web", "books", None)[i % 7] for i in range(len(ROWS))
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, ROWS, SOURCES).write.parquet(f"{corpus_dir}/documents.parquet")
    make_labels_df(spark, [(n, int(n % 6 == 0)) for n in range(200)]).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_benchmark_df(spark, [(1, random_text(20, 777))]).write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return corpus_dir


def test_each_stage_consumes_previous_stage_output(
    spark, corpus, monkeypatch, tmp_path
):
    stage_outputs = {}
    monkeypatch.setattr(
        corpus_pipeline,
        "saved",
        lambda docs, name: stage_outputs.setdefault(name, saved(docs, name)),
    )
    shards = corpus_pipeline.run(spark, corpus, f"{tmp_path}/shards")
    *filtered, mixed = stage_outputs.values()
    assert all(
        docs.columns == documents(spark, []).columns for docs in (*filtered, mixed)
    )

    non_toxic, deduplicated, decontaminated, sampled = (
        Counter(row.doc_id for row in docs.collect()) for docs in (*filtered, mixed)
    )
    assert Counter(doc_id for doc_id, _ in ROWS) - non_toxic == Counter(
        range(0, 300, 6)
    )
    assert non_toxic - deduplicated == Counter([COPY, 1002, 1003, 1004, None, None])
    assert deduplicated - decontaminated == Counter([CONTAMINATED])
    assert sampled.keys() < decontaminated.keys() and max(sampled.values()) >= 3
    assert to_sorted_tuples(shards.drop("shard", "slot")) == to_sorted_tuples(mixed)
    assert shards.select("shard", "slot").distinct().count() == sampled.total()
    assert len(list(tmp_path.glob("shards/shard=*"))) == 40


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, corpus, name, stage):
    assert saved(stage(spark, documents(spark, []), corpus), name).collect() == []
