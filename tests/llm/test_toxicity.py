from random import Random

import numpy as np
import pyarrow as pa
import pytest

from fridaycast.llm.ftrl import Ftrl, sigmoid
from fridaycast.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    extract_features,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.corpora import documents, edge_case_docs, random_text, to_sorted_tuples

# Insults made up for the test.
INSULTS = ["grobnik", "Zwerf", "plonkard", "vexlow"]


def make_message(doc_id):
    insults = " ".join(Random(doc_id).sample(INSULTS, 2)) if doc_id % 6 == 0 else ""
    return f"{random_text(20, doc_id)} {insults} {random_text(20, -doc_id)}"


def make_labels_df(spark, rows):
    doc_ids = [doc_id for doc_id, _ in rows]
    labels = [label for _, label in rows]
    return spark.createDataFrame(
        pa.table(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "toxic": pa.array(labels, pa.int32()),
            }
        )
    )


ROWS = [*((doc_id, make_message(doc_id)) for doc_id in range(900)), *edge_case_docs()]
LABELS = [
    *((doc_id, int(doc_id % 6 == 0)) for doc_id in range(600)),
    (0, 0),
    (700, None),
    (None, 1),
    (1001, 0),
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        documents(spark, ROWS), make_labels_df(spark, LABELS), shard_examples=250
    )


def test_drops_only_toxic_documents_from_held_out_set(spark, model):
    docs_df = documents(spark, ROWS[600:])
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    expected_ids = [(doc_id,) for doc_id in range(600, 900) if doc_id % 6] + [
        doc[:1] for doc in edge_case_docs()
    ]
    assert to_sorted_tuples(filtered_df.select("doc_id")) == to_sorted_tuples(
        expected_ids
    )


def test_scores_edge_case_rows(spark, model):
    scored_rows = score_toxicity(documents(spark, edge_case_docs()), model).collect()
    assert len(scored_rows) == len(edge_case_docs())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert [
        row.score for row in scored_rows if row.doc_id in (1001, 1002)
    ] == pytest.approx([sigmoid(model.bias)] * 2)


def test_detects_toxicity_at_end_of_long_text(model):
    assert model.scores(
        ["filler " * 300_000 + "grobnik zwerf", "filler " * 300_000]
    ).round().tolist() == [1, 0]


def test_clean_text_cannot_outweigh_a_toxic_passage():
    clean_words = [f"kind{i}" for i in range(3_000)]
    features = np.unique(np.concatenate(extract_features(["grobnik", *clean_words])))
    weights = np.where(np.isin(features, extract_features(["grobnik"])[0]), 3.0, -0.005)
    texts = [
        " ".join([*clean_words[:i], "grobnik", *clean_words[i:]])
        for i in (0, 255, 256, 1_700, 3_000)
    ]
    assert weights.sum() < 0
    assert ToxicityModel(features, weights, -1.0).scores(
        [*texts, " ".join(clean_words)]
    ).round().tolist() == [1] * 5 + [0]


def test_features_include_styled_and_rare_unicode_letters_but_not_emoji(model):
    assert model.scores(["𝐠𝐫𝐨𝐛𝐧𝐢𝐤 𝖹𝗐𝖾𝗋𝖿"]) == model.scores(["grobnik zwerf"]) > 0.5
    cjk_features, other_cjk_features, emoji_features = extract_features(
        ["𠀀𠀁", "𠀂𠀃", "😀"]
    )
    assert (
        len(cjk_features)
        and not np.isin(cjk_features, other_cjk_features).any()
        and not len(emoji_features)
    )


def test_ftrl_matches_per_coordinate_reference_implementation():
    rng = Random(0)
    learner = Ftrl(l1=0.05, l2=0.1, epochs=3, min_examples=1, dropout=0)
    examples = [sorted(rng.sample(range(12), 4)) for _ in range(40)]
    labels = [int(0 in example or 1 in example) for example in examples]

    def smoothed_log_frequency(feature, label):
        feature_count = sum(
            feature in example
            for example, example_label in zip(examples, labels)
            if example_label == label
        )
        return np.log(
            feature_count / (labels.count(label) + 1)
            + learner.smoothing / (len(labels) + 2)
        )

    def compute_weight(i, epoch):
        l1, l2 = (0, 0) if i == "bias" else (learner.l1 * epoch, learner.l2 * epoch)
        learning_rate = learner.alpha / (learner.beta + n[i] ** 0.5)
        return (
            0
            if abs(z[i]) <= l1
            else (np.sign(z[i]) * l1 - z[i]) / (1 / learning_rate + l2)
        )

    x = {
        feature: smoothed_log_frequency(feature, 1) - smoothed_log_frequency(feature, 0)
        for feature in range(12)
    } | {"bias": 1}
    z = dict.fromkeys(x, 0)
    n = dict.fromkeys(x, 0)
    training_rng = np.random.default_rng(learner.seed)
    for epoch in (1, 2, 3):
        for row in training_rng.permutation(40):
            training_rng.random(5)
            w = {i: compute_weight(i, epoch) for i in [*examples[row], "bias"]}
            error = 1 / (1 + np.exp(-sum(w[i] * x[i] for i in w))) - labels[row]
            for i in w:
                gradient = error * x[i]
                z[i] += (
                    gradient
                    - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / learner.alpha * w[i]
                )
                n[i] += gradient**2

    features, weights, bias = learner.fit(list(np.array(examples)), np.array(labels))
    expected = {i: compute_weight(i, 3) * x[i] for i in x if compute_weight(i, 3)}
    assert (
        dict(zip(features.tolist(), weights)) | {"bias": bias}
        == pytest.approx(expected)
        and len(expected) < 13
    )


def test_score_is_sigmoid_of_bias_plus_active_feature_weights(model):
    texts = [make_message(doc_id) for doc_id in range(40)] + [
        "",
        "grobnik",
        "vexlow vexlow",
    ]
    logits = [
        model.weights[np.isin(model.features, extract_features([text])[0])].sum()
        for text in texts
    ]
    assert model.scores(texts) == pytest.approx(sigmoid(model.bias + np.array(logits)))


def test_fit_is_invariant_to_row_order_and_duplicates(spark, model):
    refitted_model = fit_toxicity(
        documents(spark, ROWS[::-1] + ROWS[:50]),
        make_labels_df(spark, LABELS * 2),
        shard_examples=250,
    )
    assert np.array_equal(refitted_model.features, model.features) and np.array_equal(
        refitted_model.weights, model.weights
    )


def test_skip_grams_capture_word_order():
    texts = [
        (
            f"you {random_text(1, n)} grobnik"
            if n % 2
            else f"grobnik {random_text(1, n)} you"
        )
        for n in range(200)
    ]
    fitted_model = ToxicityModel(
        *Ftrl().fit(extract_features(texts), np.arange(200) % 2)
    )
    assert fitted_model.scores(
        ["you unheard grobnik", "grobnik unheard you"]
    ).round().tolist() == [1, 0]


def test_dropout_makes_co_occurring_features_individually_predictive():
    texts = [
        f"{random_text(20, n)} {' '.join(Random(n).sample(INSULTS, 4)) * (n % 6 == 0)}"
        for n in range(600)
    ]
    examples = extract_features(texts)
    labels = np.arange(600) % 6 == 0
    single_insult_texts = [f"{random_text(20, -1)} {insult}" for insult in INSULTS]
    assert (
        ToxicityModel(*Ftrl(dropout=0).fit(examples, labels)).scores(
            single_insult_texts
        )
        < 0.5
    ).all()
    assert (
        ToxicityModel(*Ftrl().fit(examples, labels)).scores(single_insult_texts) > 0.5
    ).all()


def test_l1_penalty_produces_sparse_weights():
    examples = extract_features([make_message(doc_id) for doc_id in range(600)])
    labels = np.arange(600) % 6 == 0
    assert 20 * len(Ftrl().fit(examples, labels)[0]) < len(
        Ftrl(l1=0).fit(examples, labels)[0]
    )


def test_handles_empty_labels_and_documents(spark, model):
    untrained_model = fit_toxicity(documents(spark, ROWS), make_labels_df(spark, []))
    assert untrained_model.scores(["grobnik", ""]).tolist() == [0, 0]
    assert score_toxicity(documents(spark, []), model).collect() == []
