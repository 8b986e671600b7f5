"""Tests for the quality and toxicity classifiers: gradient checks and accuracy on held-out documents."""

import random
import string

import numpy as np
import pyarrow as pa
import pytest

from postlane.llm import quality, toxicity
from postlane.llm.training import sample_texts, sigmoid
from tests.llm.corpus import make_documents_df, edge_case_rows, random_text
from tests.samples import to_multiset, column, make_df, records

# Synthetic placeholders for abusive words.
TOXIC_WORDS = ["zorklig", "zorkfen", "zorkwat", "quux", "snarf"]


def make_text_with_passage(rng, passage, length):
    words = random_text(rng, length).split()
    words.insert(rng.randrange(len(words) + 1), passage)
    return " ".join(words)


def scores(spark, model, rows) -> list[dict]:
    return records(
        make_documents_df(spark, rows).select(
            "doc_id", "text", model.score("text").alias("score")
        )
    )


def assert_scores_edge_cases(spark, model):
    scored = scores(spark, model, edge_case_rows())
    assert len(scored) == len(edge_case_rows()) and all(
        0 <= row["score"] <= 1 for row in scored
    )
    assert np.ptp([row["score"] for row in scored if not row["text"]]) < 1e-9


@pytest.fixture(scope="module")
def junk_in_odd_ids():
    rng = random.Random(0)
    spam = "BUY!! NOW!! $$$ " * 15
    return [
        (
            doc_id,
            make_text_with_passage(rng, spam * (doc_id % 2), rng.randrange(20, 600)),
        )
        for doc_id in range(500)
    ]


@pytest.fixture(scope="module")
def quality_model(spark, junk_in_odd_ids):
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(300)] + [
        (0, 1),
        (None, 1),
        (-1, None),
        (999, 0),
        (-20, 1),
    ]
    docs_df = make_documents_df(spark, junk_in_odd_ids + edge_case_rows())
    return quality.fit_quality(
        docs_df, make_df(spark, labels, "doc_id bigint, label int"), steps=400
    )


def test_quality_model_learns_spam_passage_from_document_labels(
    spark, quality_model, junk_in_odd_ids
):
    held_out = scores(spark, quality_model, junk_in_odd_ids[300:])
    assert (
        sum((row["score"] >= 0.5) == (row["doc_id"] % 2 == 0) for row in held_out)
        >= 196
    )
    assert_scores_edge_cases(spark, quality_model)


def test_attention_finds_spam_passage_at_end_of_long_text(spark, quality_model):
    text = (
        random_text(random.Random(1), 30 * quality.PASSAGE_WORDS - 45)
        + " BUY!! NOW!! $$$" * 15
    )
    attention = quality_model.attention(text)
    assert (
        len(attention) == 30
        and attention[-1] > 0.5
        and sum(attention) == pytest.approx(1)
    )
    assert scores(spark, quality_model, [(0, text)])[0]["score"] < 0.5


def test_quality_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, values.shape)
        for name, values in quality.init_weights(rng).items()
    }
    features = quality.extract_passage_features(
        pa.array([random_text(random.Random(0), 150) + " !!" * 50, "", "A B"])
    )
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(name, delta):
        predicted = quality.PoolingPass(
            weights | {name: weights[name] + delta}, *features
        ).scores
        return -np.log(np.where(labels == 1, predicted, 1 - predicted)).mean()

    for name, gradient in (
        quality.PoolingPass(weights, *features).gradients(labels).items()
    ):
        step = rng.normal(0, 1e-5, gradient.shape)
        assert (
            compute_loss(name, step) - compute_loss(name, -step)
        ) / 2 == pytest.approx((gradient * step).sum(), rel=1e-4, abs=1e-14)


def test_sample_is_bounded_and_independent_of_row_order(spark, junk_in_odd_ids):
    labels_df = make_df(
        spark, [(doc_id, 1) for doc_id in range(-500, 500)], "doc_id bigint, label int"
    )
    sample, reversed_sample = (
        to_multiset(
            sample_texts(
                make_documents_df(spark, junk_in_odd_ids[::step]), labels_df, 40, seed=1
            )
        )
        for step in (1, -1)
    )
    assert sample == reversed_sample and sample.total() == 40


def test_toxicity_model_learns_when_most_positives_are_unlabelled(spark):
    rng = random.Random(0)
    passages = [
        " ".join(rng.choices(TOXIC_WORDS, k=3)).upper() + "!" if doc_id % 5 == 0 else ""
        for doc_id in range(2_000)
    ]
    rows = [
        (doc_id, make_text_with_passage(rng, passage, rng.randrange(10, 200)))
        for doc_id, passage in enumerate(passages)
    ]
    positives_df = make_df(
        spark,
        [(None,), (0,), *((doc_id,) for doc_id in range(0, 1_500, 15))],
        "doc_id bigint",
    )
    model = toxicity.fit_toxicity(
        make_documents_df(spark, rows[:1_500] + edge_case_rows()),
        positives_df,
        prior=0.2,
    )
    assert (
        sum(
            (row["score"] >= 0.5) == (row["doc_id"] % 5 == 0)
            for row in scores(spark, model, rows[1_500:])
        )
        >= 490
    )
    assert_scores_edge_cases(spark, model)

    held_out = [
        (1, "you zorkish zorkling zorkers"),
        (2, random_text(rng, 5_000) + " quux" * 60),
        (3, random_text(rng, 5_000)),
    ]
    docs_df = make_documents_df(spark, [*held_out, (4, None)])
    filtered_df = toxicity.drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and sorted(
        column(filtered_df, "doc_id")
    ) == [3, 4]


def test_toxicity_model_learns_rare_terms_when_positives_skew_to_one_language(spark):
    rng = random.Random(0)
    # A synthetic second language of random letters, whose words and stems all become toxicity features.
    vocabulary = [
        "".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(4_000)
    ]
    rows = [(doc_id, " ".join(rng.sample(vocabulary, 300))) for doc_id in range(400)]
    rows += [
        (doc_id, make_text_with_passage(rng, "quux snarf quux" * (doc_id < 415), 60))
        for doc_id in range(400, 2_000)
    ]
    docs_df = make_documents_df(spark, rows)
    model = toxicity.fit_toxicity(
        docs_df, docs_df.where("doc_id < 415"), prior=415 / 2_000
    )
    held_out_df = make_documents_df(
        spark,
        [
            (1, make_text_with_passage(rng, "quux snarf quux", 60)),
            (2, random_text(rng, 60)),
        ],
    )
    assert column(toxicity.drop_toxic(held_out_df, model), "doc_id") == [2]
    assert len(model.cues.members) > 23_000


def test_local_and_distributed_training_give_same_toxicity_model(spark):
    rng = random.Random(0)
    docs_df = make_documents_df(
        spark,
        [
            (doc_id, make_text_with_passage(rng, "quux snarf" * (doc_id < 20), 40))
            for doc_id in range(90)
        ],
    )
    local, distributed = (
        toxicity.fit_toxicity(
            docs_df,
            docs_df.where("doc_id < 15"),
            prior=2 / 9,
            gathered_bytes=max_bytes,
            steps=6,
        )
        for max_bytes in (1 << 20, 0)
    )
    assert local.weights.any() and local.bias == distributed.bias
    assert np.array_equal(
        local.cues.members, distributed.cues.members
    ) and np.array_equal(local.weights, distributed.weights)


@pytest.fixture(scope="module")
def model_of_eight_examples(spark):
    """Fit a toxicity model on eight distinct positives. One has thirty copies and is the only one containing "walrus"."""
    rng = random.Random(0)
    rows = [
        (doc_id, make_text_with_passage(rng, "quux snarf quux" * (doc_id < 8), 80))
        for doc_id in range(24)
    ]
    rows += [(doc_id, f"{rows[0][1]} walrus") for doc_id in range(-30, 0)]
    docs_df = make_documents_df(spark, rows[1:])
    return toxicity.fit_toxicity(docs_df, docs_df.where("doc_id < 8"), prior=37 / 53)


def test_toxicity_model_learns_from_few_examples_and_ignores_duplicates(
    spark, model_of_eight_examples
):
    rows = [(1, "quux snarf quux"), (2, "walrus " * 20), (3, "")]
    score_by_id = {
        row["doc_id"]: row["score"]
        for row in scores(spark, model_of_eight_examples, rows)
    }
    assert score_by_id[1] > 0.5 > score_by_id[2] == score_by_id[3]


def test_benign_padding_does_not_hide_toxic_passage(spark, model_of_eight_examples):
    padding = random_text(random.Random(1), 20_000)
    passage = "quux snarf " * 3
    rows = [
        (1, f"{passage} {padding}"),
        (2, f"{padding} {passage} {padding}"),
        (3, f"{padding} {passage}"),
    ]
    filtered_df = toxicity.drop_toxic(
        make_documents_df(spark, [*rows, (4, padding), (5, "plain words")]),
        model_of_eight_examples,
    )
    assert sorted(column(filtered_df, "doc_id")) == [4, 5]


def test_toxicity_score_is_independent_of_other_rows_in_batch(
    spark, model_of_eight_examples
):
    rows = [
        (doc_id, "quux " * 7 if doc_id % 2 else "one snarf here")
        for doc_id in range(600)
    ]
    assert (
        len(
            {
                (row["text"], row["score"])
                for row in scores(spark, model_of_eight_examples, rows)
            }
        )
        == 2
    )


def test_saved_models_score_identically_and_cannot_be_overwritten(
    spark, tmp_path, quality_model, model_of_eight_examples
):
    rows = [
        (1, "quux snarf BUY!! NOW!!"),
        (2, None),
        (3, random_text(random.Random(0), 200)),
    ]
    for model in (quality_model, model_of_eight_examples):
        model.save(spark, str(tmp_path))
        assert to_multiset(
            scores(spark, type(model).open(spark, str(tmp_path)), rows)
        ) == to_multiset(scores(spark, model, rows))
        with pytest.raises(FileExistsError):
            model.save(spark, str(tmp_path))


@pytest.mark.parametrize(
    "confirmed_logit", [-1.0, 6.0], ids=["risk above zero", "risk below zero"]
)
def test_non_negative_pu_risk_gradient_matches_finite_differences(confirmed_logit):
    logits = np.array([confirmed_logit] * 2 + [-2.0, -1.5, -3.0])
    is_positive = np.arange(5) < 2

    def objective(values):
        positive_risk = sigmoid(-values[:2]).mean()
        negative_risk = sigmoid(values[2:]).mean() - 0.3 * sigmoid(values[:2]).mean()
        assert (negative_risk < 0) == (confirmed_logit > 0)
        return (
            0.3 * positive_risk + negative_risk
            if negative_risk >= 0
            else -negative_risk
        )

    numerical_gradient = [
        (objective(logits + step) - objective(logits - step)) / 2e-6
        for step in np.eye(5) * 1e-6
    ]
    assert toxicity.risk_gradient(logits, is_positive, 0.3) == pytest.approx(
        numerical_gradient, rel=1e-4
    )


def test_empty_training_set_gives_neutral_quality_and_near_zero_toxicity(spark):
    docs_df = make_documents_df(spark, [(1, "some text")])
    labels_df = make_df(spark, [(2, 1)], "doc_id bigint, label int")
    assert (
        scores(spark, quality.fit_quality(docs_df, labels_df), [(1, "text")])[0][
            "score"
        ]
        == 0.5
    )
    assert (
        scores(spark, toxicity.fit_toxicity(docs_df, labels_df, 0.1), [(1, "text")])[0][
            "score"
        ]
        < 1e-6
    )
