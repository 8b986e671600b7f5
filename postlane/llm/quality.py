"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Each document is a bag of passages, and only the bag is labelled. Passages are encoded and pooled with gated attention,
and the pooled encoding is scored, so the model learns which passages matter. Scoring reads every passage of a text
and requires no shuffle. Null or empty text is treated as one passage with no words.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
    offsets_to_parent_indices,
    concat_ranges,
    run_start_mask,
    split_by_bytes,
)
from postlane.llm.training import (
    Adam,
    Weights,
    sample_texts,
    save_arrays,
    load_arrays,
    score_column,
    sigmoid,
)
from postlane.llm.words import NOT_WHITESPACE, Words, gram_hashes
from postlane.scratch import stored

PASSAGE_WORDS = 64

# Byte classes whose frequencies are used as passage features. All other bytes fall into one extra class.
_BYTE_KINDS = [
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    *string.punctuation,
]
_KIND_OF_BYTE = bytes(
    next(
        (class_id for class_id, chars in enumerate(_BYTE_KINDS) if chr(byte) in chars),
        len(_BYTE_KINDS),
    )
    for byte in range(256)
)
_WORD_LENGTHS = 16
_WORD_BUCKETS = 64
_REPEAT_WIDTHS = (1, 3)
NUM_FEATURES = (
    len(_BYTE_KINDS) + 1 + _WORD_LENGTHS + _WORD_BUCKETS + len(_REPEAT_WIDTHS) + 1
)

_ENCODING, _ATTENTION = 32, 16
_BAGS_PER_STEP = 64
_RATE, _DECAY = 0.005, 1e-4


@dataclass(frozen=True)
class QualityModel:
    weights: Weights

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "QualityModel":
        return cls(load_arrays(spark, path, "quality"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory so that later batches are scored consistently."""
        save_arrays(spark, path, "quality", self.weights)

    def score(self, text: Column | str) -> Column:
        """Return the probability that each text is of good quality."""
        return score_column(
            lambda texts: PoolingPass(
                self.weights, *extract_passage_features(texts)
            ).scores,
            text,
        )

    def attention(self, text: str) -> list[float]:
        """Return the attention weight of each passage in a text."""
        return PoolingPass(
            self.weights, *extract_passage_features(pa.array([text]))
        ).attention.tolist()


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_passages: int = 200_000,
    steps: int = 1500,
    seed: int = 0,
) -> QualityModel:
    """Train a model from a table of ``doc_id`` and ``label`` (1 for good, 0 for bad), ignoring nulls.

    Executors extract passage features for a sample of at most ``max_documents`` labelled documents. Whole documents
    totalling at most ``max_passages`` passages are then collected to the driver for training. With no training data,
    every score is 0.5.
    """
    examples = sample_texts(
        docs, labels.select("doc_id", F.col("label").cast("int")), max_documents, seed
    )
    featurized = examples.mapInArrow(
        _featurize_examples, "lot bigint, label int, passages bigint, features binary"
    )
    with stored(featurized.where(F.col("passages") <= max_passages)) as bags:
        sizes = bags.select("lot", "passages").toArrow().sort_by("lot")
        sample_keys = sizes["lot"].to_numpy()[
            np.cumsum(sizes["passages"].to_numpy()) <= max_passages
        ]
        sample = bags.where(
            F.col("lot") <= int(sample_keys[-1]) if len(sample_keys) else F.lit(False)
        ).toArrow()

    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    order = np.argsort(sample["lot"].to_numpy())
    optimiser = Adam(weights, _RATE)
    bag_features = [
        np.frombuffer(features.as_buffer(), np.float16)
        for features in sample["features"]
    ]
    passage_counts = sample["passages"].to_numpy()
    targets = sample["label"].to_numpy().astype(np.float32)
    for _ in range(steps if len(sample) else 0):
        batch_indices = rng.choice(order, _BAGS_PER_STEP)
        features = np.concatenate(
            [bag_features[i] for i in batch_indices], dtype=np.float32
        ).reshape(-1, NUM_FEATURES)
        gradients = PoolingPass(
            weights, features, lengths_to_offsets(passage_counts[batch_indices])
        ).gradients(targets[batch_indices])
        optimiser.step(
            {
                name: gradient + _DECAY * weights[name]
                for name, gradient in gradients.items()
            }
        )
    return QualityModel(weights)


def init_weights(rng: np.random.Generator) -> Weights:
    shapes = {
        "encoder": (NUM_FEATURES, _ENCODING),
        "content": (_ENCODING, _ATTENTION),
        "gate": (_ENCODING, _ATTENTION),
        "focus": (_ATTENTION,),
    }
    weights = {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    }
    weights |= {
        "encoder_bias": np.zeros(_ENCODING),
        "output": np.zeros(_ENCODING),
        "output_bias": np.zeros(1),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


class PoolingPass:
    """A forward pass of the network over the passages of a batch of documents."""

    def __init__(
        self, weights: Weights, features: np.ndarray, offsets: np.ndarray
    ) -> None:
        self._weights, self._features = weights, features
        bag_starts = offsets[:-1]
        self._bag = offsets_to_parent_indices(offsets)
        self._encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
        self._content = np.tanh(self._encoded @ weights["content"])
        self._gate = sigmoid(self._encoded @ weights["gate"])
        logits = (self._content * self._gate) @ weights["focus"]
        exp_logits = np.exp(logits - np.maximum.reduceat(logits, bag_starts)[self._bag])
        self.attention = exp_logits / np.add.reduceat(exp_logits, bag_starts)[self._bag]
        self._pooled = np.add.reduceat(
            self.attention[:, None] * self._encoded, bag_starts
        )
        self.scores = sigmoid(self._pooled @ weights["output"] + weights["output_bias"])

    def gradients(self, labels: np.ndarray) -> Weights:
        """Return the gradients of the mean cross-entropy loss with respect to the weights."""
        weights = self._weights
        encoded = self._encoded
        content = self._content
        gate = self._gate
        grad_output = (self.scores - labels) / len(labels)
        grad_pooled = (grad_output[self._bag] * self.attention)[:, None] * weights[
            "output"
        ]
        grad_logits = (grad_pooled * (encoded - self._pooled[self._bag])).sum(axis=1)
        grad_content = grad_logits[:, None] * weights["focus"] * gate * (1 - content**2)
        grad_gate = (
            grad_logits[:, None] * weights["focus"] * content * gate * (1 - gate)
        )
        grad_encoder = (
            grad_pooled
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        ) * (1 - encoded**2)
        return {
            "output": grad_output @ self._pooled,
            "output_bias": grad_output.sum(keepdims=True),
            "focus": grad_logits @ (content * gate),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "encoder": self._features.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
        }


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of ``NUM_FEATURES`` features per passage, and the offsets that group the passages by text.

    Each text is split evenly into passages of at most ``PASSAGE_WORDS`` words. The features are the square roots of
    the relative frequencies of byte classes, word lengths and hashed words, the word and n-gram repetition rates, and
    the passage length as a fraction of the maximum.
    """
    words = Words.of(texts, NOT_WHITESPACE)
    passage_counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(passage_counts)
    text_ids = offsets_to_parent_indices(offsets)
    positions = concat_ranges(0, passage_counts)
    num_passages = offsets[-1]
    word_offsets = np.append(
        words.bounds[text_ids]
        + positions * words.counts[text_ids] // passage_counts[text_ids],
        len(words.starts),
    )
    passage_ids = offsets_to_parent_indices(word_offsets)
    word_counts = np.diff(word_offsets)

    data, text_offsets = to_byte_buffer(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )
    byte_offsets = np.append(words.starts, 0)[word_offsets]
    byte_offsets[offsets] = text_offsets
    byte_classes = np.frombuffer(data.tobytes().translate(_KIND_OF_BYTE), np.uint8)

    def compute_frequencies(
        lengths: np.ndarray, bin_ids: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            np.repeat(np.arange(num_passages) * num_bins, lengths) + bin_ids,
            minlength=num_passages * num_bins,
        )
        return counts.reshape(num_passages, num_bins) / np.maximum(lengths, 1)[:, None]

    def compute_repetition_rate(ngram_hashes: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(
            passage_ids << 32 | (ngram_hashes >> np.uint64(32)).view(np.int64)
        )
        return np.bincount(
            passage_ids[~run_start_mask(sorted_keys)], minlength=num_passages
        ) / np.maximum(word_counts, 1)

    hashes = words.hashes()
    columns = [
        compute_frequencies(np.diff(byte_offsets), byte_classes, len(_BYTE_KINDS) + 1),
        compute_frequencies(
            word_counts, np.minimum(words.lengths, _WORD_LENGTHS) - 1, _WORD_LENGTHS
        ),
        compute_frequencies(
            word_counts, hashes.view(np.int64) & (_WORD_BUCKETS - 1), _WORD_BUCKETS
        ),
        *(
            compute_repetition_rate(gram_hashes(hashes, ngram_size))
            for ngram_size in _REPEAT_WIDTHS
        ),
        word_counts / PASSAGE_WORDS,
    ]
    return np.sqrt(np.column_stack(columns)), offsets


def _featurize_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_by_bytes(batch["text"]):
            features, offsets = extract_passage_features(batch["text"][chunk])
            packed = from_byte_buffer(
                features.astype(np.float16).ravel().view(np.uint8),
                offsets * NUM_FEATURES * 2,
            )
            columns = {name: batch[name][chunk] for name in ("lot", "label")}
            yield pa.record_batch(
                columns | {"passages": np.diff(offsets), "features": packed}
            )
