"""Tests for the n-gram language model, checked against a dictionary-based reference with the same smoothing."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlane import scratch
from postlane.llm import language_model, word_ids
from postlane.llm.language_model import (
    COSTS_PER_DECADE,
    LanguageModel,
    SmoothingConfig,
    fit_and_score,
)
from tests.llm.corpus import make_documents_df, edge_case_rows, random_text, tokenise
from tests.samples import to_multiset, records


class ReferenceLanguageModel:
    """Plain Python n-gram model that uses the empty string as the start and end token of each text."""

    def __init__(self, texts, smoothing):
        self.order = smoothing.order
        self.discount = smoothing.discount
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(len(ngram))
        )
        self.words = [ngram[0] for ngram in self.counts if len(ngram) == 1]
        self.seen, self.given_up = Counter(), Counter()
        for ngram, count in self.counts.items():
            self.seen[ngram[:-1]] += count
            self.given_up[ngram[:-1]] += min(count, self.discount)

    def grams(self, text):
        tokens = ("", *tokenise(text), "")
        return [
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.counts[ngram] + 1) / (self.seen[()] + len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context_count = self.seen[ngram[:-1]]
        discounted_count = max(self.counts[ngram] - self.discount, 0)
        return (
            (discounted_count + self.given_up[ngram[:-1]] * lower_order_prob)
            / context_count
            if context_count
            else lower_order_prob
        )

    def check(self, row, text):
        ngrams = self.grams(text)
        assert (row["n_tokens"], row["n_known"]) == (
            len(ngrams),
            sum(ngram[-1:] in self.counts for ngram in ngrams),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10(self.probability(ngram[-1:])) for ngram in ngrams)
        )
        tolerance = len(ngrams) * self.order / 2 / COSTS_PER_DECADE
        assert row["score"] == pytest.approx(
            sum(math.log10(self.probability(ngram)) for ngram in ngrams), abs=tolerance
        )


@pytest.mark.parametrize(
    "smoothing",
    [
        SmoothingConfig(tokens_per_shard=9_000),
        SmoothingConfig(discount=1.0, tokens_per_shard=9_000),
        SmoothingConfig(order=4, discount=0.75),
    ],
    ids=["many shards", "discount of one", "4-grams"],
)
def test_scores_match_reference_model_within_quantisation_error(spark, work, smoothing):
    rng = random.Random(0)
    rows = [
        (doc_id, random_text(rng, rng.randrange(40), 300)) for doc_id in range(300)
    ] + edge_case_rows()
    reference = ReferenceLanguageModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id < 200],
        smoothing,
    )
    for context in [("",), ("", reference.words[0]), ("unseen", reference.words[1])]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, "unseen"]
        ) == pytest.approx(1)

    model, scores_df = fit_and_score(
        make_documents_df(spark, rows),
        F.col("doc_id") < 200,
        smoothing,
        work.path("model"),
    )
    texts = {(doc_id, len(tokenise(text)) + 1): text for doc_id, text in rows}
    scored = records(scores_df)
    assert len(scored) == len(rows) and model.vocabulary.tokens == reference.seen[()]
    for row in scored:
        reference.check(row, texts[row["doc_id"], row["n_tokens"]])
    held_out_text = f"{rows[3][1]} unseen {rows[4][1]}"
    loaded_model = LanguageModel.open(spark, work.path("model"))
    reference.check(
        records(loaded_model.score(make_documents_df(spark, [(0, held_out_text)])))[0],
        held_out_text,
    )


def test_singleton_ngrams_contribute_to_score_by_default(spark):
    words = [f"word{i}" for i in range(50)]
    rows = [(0, " ".join(words)), (1, " ".join(words)), (2, " ".join(reversed(words)))]
    _, scores_df = fit_and_score(make_documents_df(spark, rows), F.col("doc_id") == 0)
    score_per_token = {
        row["doc_id"]: row["score"] / row["n_tokens"] for row in records(scores_df)
    }
    assert score_per_token[1] > score_per_token[2] + 1


def test_training_writes_no_scratch_table_with_one_row_per_ngram(spark, monkeypatch):
    row_counts = []
    original_write = scratch._written_to

    def spy_write(*args, **kwargs):
        written_df = original_write(*args, **kwargs)
        row_counts.append(written_df.count())
        return written_df

    monkeypatch.setattr(scratch, "_written_to", spy_write)
    rng = random.Random(0)
    smoothing = SmoothingConfig(tokens_per_shard=5_000)
    texts = [
        " ".join(f"word{rng.randrange(500)}" for _ in range(1_000)) for _ in range(30)
    ]
    model, scores_df = fit_and_score(
        make_documents_df(spark, list(enumerate(texts))), F.lit(True), smoothing
    )
    reference = ReferenceLanguageModel(texts, smoothing)
    scored = records(scores_df)
    assert max(row_counts) <= model.vocabulary.size < len(
        reference.counts
    ) / 100 and len(scored) == len(texts)
    for row in scored:
        reference.check(row, texts[row["doc_id"]])


def test_hot_bigram_is_fully_counted_with_skewed_and_empty_shards(spark):
    rng = random.Random(0)
    smoothing = SmoothingConfig(tokens_per_shard=50)
    texts = [
        " ".join(f"of the word{rng.randrange(5)}" for _ in range(40)) for _ in range(20)
    ]
    texts.append("the of word1 word2 unseen of the unseen")
    _, scores_df = fit_and_score(
        make_documents_df(spark, list(enumerate(texts))),
        F.col("doc_id") < 20,
        smoothing,
    )
    reference = ReferenceLanguageModel(texts[:20], smoothing)
    scored = records(scores_df)
    assert len(scored) == len(texts)
    for row in scored:
        reference.check(row, texts[row["doc_id"]])


def test_word_counts_are_preserved_when_most_bins_lack_lookups_or_known_words(
    spark, monkeypatch
):
    monkeypatch.setattr(word_ids, "WORDS_PER_BIN", 1)
    training_text = random_text(random.Random(0), 400)
    held_out_text = f"unseen {random_text(random.Random(0), 5)} \x00 🌿"
    model, _ = fit_and_score(
        make_documents_df(spark, [(0, training_text)]),
        F.lit(True),
        SmoothingConfig(order=2),
    )
    (scored,) = records(model.score(make_documents_df(spark, [(1, held_out_text)])))
    ReferenceLanguageModel([training_text], SmoothingConfig(order=2)).check(
        scored, held_out_text
    )


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    _, scores_df = fit_and_score(
        make_documents_df(spark, [(1, "a b"), (2, None)]),
        F.lit(False),
        SmoothingConfig(order=2),
    )
    assert to_multiset(scores_df) == {
        (1, False, 3, 0, 0, 0): 1,
        (2, False, 1, 0, 0, 0): 1,
    }


def test_ngrams_with_colliding_hashes_are_counted_separately(monkeypatch):
    monkeypatch.setattr(
        language_model, "scramble", lambda values: values % np.uint64(2)
    )
    ngrams = np.random.default_rng(0).integers(4, size=(500, 2))
    ngram_counts, _ = language_model._sum_ngram_counts(
        ngrams, np.ones(500, np.int64), seed=0
    )
    assert sorted(ngram_counts.tolist()) == sorted(
        [*ngram, n] for ngram, n in Counter(map(tuple, ngrams.tolist())).items()
    )
