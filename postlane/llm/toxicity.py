"""Toxicity classifier trained with non-negative positive-unlabelled learning (Kiryo et al., 2017).

Training needs only confirmed toxic documents (positives) and the toxic fraction of the corpus (the class prior).
Unlabelled text is treated as the negative class, and the risk is corrected for the positives it contains.

The features (``cues``) are words and word stems that are significantly more frequent in the positives. Weights are
non-negative, so a text with no features, such as a null or empty one, gets the minimum score. A text scores at least
as high as its most toxic passage, so benign padding cannot mask it. Scoring reads full texts and needs no shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from postlane.llm.arrays import (
    offsets_to_parent_indices,
    run_start_mask,
    scramble,
    split_by_bytes,
)
from postlane.llm.hash_set import HashSet
from postlane.llm.training import (
    Adam,
    sample_texts,
    save_arrays,
    load_arrays,
    score_column,
    sigmoid,
)
from postlane.llm.words import LETTERS_AND_DIGITS, Words
from postlane.scratch import working_tables

PASSAGE_WORDS = 300

_STEM_BYTES = range(4, 9)
# Minimum G statistic for an over-represented term to become a feature (one-sided p of about 0.0005).
_CHI_SQUARED_THRESHOLD = 10.83
# Length normalisation: term counts are discounted sublinearly in texts longer than about _SHORT_TEXT words.
_SHORT_TEXT, _DILUTION = 100, 0.75
_RATE, _SPARSITY = 0.1, 2e-5
# Weights are quantised to multiples of this, so sums are exact and no score depends on earlier texts in the batch.
_WEIGHT_UNIT = 2.0**-16
# Gradient terms are quantised too, so weights do not depend on how the sample is partitioned or where it is summed.
_GRADIENT_UNIT = 2.0**-40
_PACKET_DTYPES = {
    "rows": np.int32,
    "text": np.int32,
    "cue": np.int32,
    "value": np.float32,
}


@dataclass(frozen=True)
class Sightings:
    """A sparse feature matrix for ``count`` texts in COO layout: ``value[i]`` is at ``(text[i], cue[i])``."""

    count: int
    text: np.ndarray
    cue: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, cues: HashSet) -> "Sightings":
        words = Words.of(texts, LETTERS_AND_DIGITS)
        word_idx, terms = _hash_terms(words)
        hits, feature_idx = cues.find(terms)
        cells, counts = np.unique(
            offsets_to_parent_indices(words.bounds)[word_idx[hits]] << 32 | feature_idx,
            return_counts=True,
        )
        return cls(
            len(texts),
            cells >> 32,
            cells & 0xFFFFFFFF,
            counts / _length_penalty(words.counts)[cells >> 32],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.text, self.value * weights[self.cue], self.count)


# Chunks of the training sample, each as (example indices, feature matrix).
FeatureBlocks = Iterable[tuple[np.ndarray, Sightings]]


@dataclass(frozen=True)
class ToxicityModel:
    cues: HashSet
    weights: np.ndarray
    bias: float

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        arrays = load_arrays(spark, path, "toxicity")
        return cls(HashSet(arrays["cues"]), arrays["weights"], float(arrays["bias"]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory so that later batches are scored consistently."""
        arrays = {
            "cues": self.cues.members,
            "weights": self.weights,
            "bias": np.array(self.bias),
        }
        save_arrays(spark, path, "toxicity", arrays)

    def score(self, text: Column | str, passage_words: int = PASSAGE_WORDS) -> Column:
        """Return each text's toxicity probability: the maximum over the full text and all ``passage_words`` windows."""
        return score_column(
            lambda texts: sigmoid(self._evidence(texts, passage_words) + self.bias),
            text,
        )

    def _evidence(self, texts: pa.Array, passage_words: int) -> np.ndarray:
        words = Words.of(texts, LETTERS_AND_DIGITS)
        word_idx, terms = _hash_terms(words)
        hits, feature_idx = self.cues.find(terms)
        starts = word_idx[hits]
        cumsum = np.append(
            0.0,
            np.cumsum(
                np.bincount(starts, self.weights[feature_idx], len(words.starts))
            ),
        )
        text_idx = offsets_to_parent_indices(words.bounds)[starts]
        max_passage = np.zeros(len(texts))
        np.maximum.at(
            max_passage,
            text_idx,
            cumsum[np.minimum(starts + passage_words, words.bounds[text_idx + 1])]
            - cumsum[starts],
        )
        return np.maximum(
            np.diff(cumsum[words.bounds]) / _length_penalty(words.counts),
            max_passage / _length_penalty(passage_words),
        )


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    max_confirmed: int = 10_000,
    max_unlabelled: int = 30_000,
    gathered_bytes: int = 48 << 20,
    steps: int = 400,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model from the ``doc_id``s that are ``confirmed`` as toxic and the ``prior`` fraction of toxic documents.

    Training samples at most ``max_confirmed`` positives and ``max_unlabelled`` documents from the whole corpus, and
    uses all occurrences of every significant term. The features are collected to the driver if they fit in
    ``gathered_bytes``; otherwise each step is aggregated on the executors, which is slower but gives the same model.
    If no positive document is found, all scores are close to 0.
    """
    if not 0 <= prior <= 1:
        raise ValueError(f"the prior must lie between 0 and 1, but is {prior}")
    positives = sample_texts(
        docs,
        confirmed.select("doc_id", F.lit(True).alias("label")),
        max_confirmed,
        seed,
    )
    unlabelled = sample_texts(
        docs,
        docs.select("doc_id", F.lit(False).alias("label")),
        max_unlabelled,
        seed + 1,
    )
    with working_tables() as materialise:
        sample = materialise(positives.union(unlabelled))
        examples = (
            sample.select("lot", "label", F.xxhash64("text").alias("content"))
            .toArrow()
            .sort_by("lot")
        )
        is_positive = examples["label"].to_numpy()
        if not is_positive.any():
            return ToxicityModel(HashSet(np.empty(0, np.uint64)), np.empty(0), -20.0)
        terms = _select_significant_terms(
            sample, _deduplicate_examples(examples), prior
        ).toArrow()
        cues = HashSet(terms["term"].to_numpy().view(np.uint64))
        extract_features = partial(
            _extract_feature_packets, cues=cues, lots=examples["lot"].to_numpy()
        )
        packets = materialise(
            sample.mapInArrow(
                extract_features, ", ".join(f"{name} binary" for name in _PACKET_DTYPES)
            )
        )

        weights = {"cues": np.zeros(len(cues.members)), "bias": np.zeros(1)}
        optimiser = Adam(weights, _RATE)
        with _block_aggregator(packets, gathered_bytes) as aggregate:
            for _ in range(steps):
                evidence = aggregate(
                    partial(
                        _sum_evidence_by_example,
                        weights=weights["cues"],
                        examples=len(examples),
                    )
                )
                logit_grad = risk_gradient(
                    evidence + weights["bias"], is_positive, prior
                )
                weight_grad = aggregate(
                    partial(
                        _sum_gradient_by_feature,
                        slope=logit_grad,
                        cues=len(cues.members),
                    )
                )
                optimiser.step(
                    {
                        "cues": weight_grad + _SPARSITY,
                        "bias": logit_grad.sum(keepdims=True),
                    }
                )
                np.maximum(weights["cues"], 0, out=weights["cues"])
    return ToxicityModel(
        cues,
        np.rint(weights["cues"] / _WEIGHT_UNIT) * _WEIGHT_UNIT,
        float(weights["bias"][0]),
    )


def risk_gradient(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative risk under the sigmoid loss with respect to each example's logit.

    The negative-class risk is the risk on unlabelled examples minus ``prior`` times that on positives. If it falls
    below zero, the model has begun to overfit, so the step increases it instead of reducing the total risk.
    """
    scores = sigmoid(logits)
    positive_weights = prior * is_positive / is_positive.sum()
    negative_weights = ~is_positive / (~is_positive).sum() - positive_weights
    direction = (
        negative_weights - positive_weights
        if negative_weights @ scores >= 0
        else -negative_weights
    )
    return direction * scores * (1 - scores)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return docs.where(model.score("text") < threshold)


def _length_penalty(num_words: np.ndarray | int) -> np.ndarray | float:
    return (1 + num_words / _SHORT_TEXT) ** _DILUTION


def _deduplicate_examples(examples: pa.Table) -> pa.Table:
    """Keep one example per distinct text, preferring a positive one.

    Duplicates add no evidence for a feature, and a text that is in both samples must not offset its own positive count.
    """
    ordered = examples.sort_by(
        [("content", "ascending"), ("label", "descending"), ("lot", "ascending")]
    )
    return ordered.filter(run_start_mask(ordered["content"].to_numpy()))


def _select_significant_terms(
    sample: DataFrame, witnesses: pa.Table, prior: float
) -> DataFrame:
    """Select each ``term`` that at least doubles the odds of a text being toxic and passes the G-test."""
    count_terms = partial(
        _count_terms, witnesses=HashSet(witnesses["lot"].to_numpy().view(np.uint64))
    )
    counts = sample.mapInArrow(count_terms, "term bigint, seen bigint, usual bigint")
    terms = counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("seen", "usual"))
    )
    positive_freq = F.col("seen")
    unlabelled_freq = F.col("usual")
    num_positives = int(witnesses["label"].to_numpy().sum())
    positives_per_unlabelled = num_positives / max(len(witnesses) - num_positives, 1)
    positive_rate = positives_per_unlabelled / (1 + positives_per_unlabelled)

    def g_term(count: Column, rate: float) -> Column:
        return F.when(
            count > 0,
            2 * count * F.log(count / ((positive_freq + unlabelled_freq) * rate)),
        ).otherwise(0.0)

    candidates = terms.where(
        positive_freq * (1 + prior) > 2 * unlabelled_freq * positives_per_unlabelled
    )
    scored = candidates.withColumn(
        "significance",
        g_term(positive_freq, positive_rate)
        + g_term(unlabelled_freq, 1 - positive_rate),
    )
    return scored.where(F.col("significance") >= _CHI_SQUARED_THRESHOLD).select("term")


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every word, and of every stem that is shorter than its word."""
    word_indices = [np.arange(len(words.starts))]
    terms = [words.hashes()]
    for size in _STEM_BYTES:
        word_indices.append(np.flatnonzero(words.lengths > size))
        terms.append(scramble(words.heads(size)[word_indices[-1]]))
    return np.concatenate(word_indices), np.concatenate(terms)


def _count_terms(
    batches: Iterator[pa.RecordBatch], witnesses: HashSet
) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk document frequencies of each term in positive (``seen``) and unlabelled (``usual``) examples.

    Only the deduplicated examples are counted; ``witnesses`` holds their sampling keys.
    """
    for batch in batches:
        is_selected = np.zeros(len(batch), bool)
        is_selected[witnesses.find(batch["lot"].to_numpy().view(np.uint64))[0]] = True
        is_positive = batch["label"].to_numpy(zero_copy_only=False)
        masks = {"seen": is_selected & is_positive, "usual": is_selected & ~is_positive}
        for chunk in split_by_bytes(batch["text"]):
            words = Words.of(batch["text"][chunk], LETTERS_AND_DIGITS)
            word_idx, terms = _hash_terms(words)
            unique_terms, term_idx = np.unique(terms, return_inverse=True)
            cells = np.sort(
                term_idx << 32
                | chunk.start + offsets_to_parent_indices(words.bounds)[word_idx]
            )
            term_idx, text_idx = np.divmod(cells[run_start_mask(cells)], 1 << 32)
            counts = {
                name: np.bincount(term_idx[mask[text_idx]], minlength=len(unique_terms))
                for name, mask in masks.items()
            }
            yield pa.record_batch({"term": unique_terms.view(np.int64)} | counts)


def _extract_feature_packets(
    batches: Iterator[pa.RecordBatch], cues: HashSet, lots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one serialised feature block per chunk. Its ``rows`` index into ``lots``, the sorted sampling keys."""
    for batch in batches:
        for chunk in split_by_bytes(batch["text"]):
            features = Sightings.of(batch["text"][chunk], cues)
            arrays = vars(features) | {
                "rows": np.searchsorted(lots, batch["lot"][chunk].to_numpy())
            }
            yield pa.record_batch(
                {
                    name: [arrays[name].astype(dtype).tobytes()]
                    for name, dtype in _PACKET_DTYPES.items()
                }
            )


def _unpack_features(packet: Row) -> tuple[np.ndarray, Sightings]:
    rows, text_idx, feature_idx, values = (
        np.frombuffer(packet[name], dtype) for name, dtype in _PACKET_DTYPES.items()
    )
    return rows, Sightings(len(rows), text_idx, feature_idx, values)


@contextmanager
def _block_aggregator(
    packets: DataFrame, gathered_bytes: int
) -> Iterator[Callable[..., np.ndarray]]:
    """Yield a callable that sums a function over all feature blocks: on the driver if they fit, else on executors."""
    total_bytes = packets.agg(
        F.sum(sum(F.length(name) for name in _PACKET_DTYPES))
    ).first()[0]
    if total_bytes <= gathered_bytes:
        local_blocks = [
            _unpack_features(packet) for packet in packets.toLocalIterator()
        ]
        yield lambda func: func(local_blocks)
        return
    blocks_rdd = packets.rdd.map(_unpack_features).cache()
    try:
        yield lambda func: blocks_rdd.mapPartitions(
            lambda blocks: [func(blocks)]
        ).reduce(np.add)
    finally:
        blocks_rdd.unpersist()


def _sum_evidence_by_example(
    blocks: FeatureBlocks, weights: np.ndarray, examples: int
) -> np.ndarray:
    evidence = np.zeros(examples)
    for rows, features in blocks:
        evidence[rows] = features.times(weights)
    return evidence


def _sum_gradient_by_feature(
    blocks: FeatureBlocks, slope: np.ndarray, cues: int
) -> np.ndarray:
    quantised_grad = np.zeros(cues)
    for rows, features in blocks:
        quantised_grad += np.bincount(
            features.cue,
            np.rint(features.value * (slope[rows] / _GRADIENT_UNIT)[features.text]),
            cues,
        )
    return quantised_grad * _GRADIENT_UNIT
