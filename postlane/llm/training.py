"""Shared classifier utilities: bounded sampling, optimisation, model persistence and scoring of text columns."""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.folders import HadoopDirectory
from postlane.llm.arrays import split_by_bytes
from postlane.llm.documents import select_keyed_text

Weights = dict[str, np.ndarray]


def sample_texts(
    docs: DataFrame, labels: DataFrame, limit: int, seed: int
) -> DataFrame:
    """Sample the texts for at most ``limit`` rows of ``labels``, a DataFrame with ``doc_id`` and ``label``.

    The sampling key, returned as ``lot``, depends only on the id and the seed, and the lowest keys are selected. Ids
    that are null or missing from ``docs`` are skipped. An id with several labels gets the largest, and one with
    several texts gets the last in sort order.
    """
    unique_labels = (
        labels.where(F.col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched = unique_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi")
    sampled = (
        matched.withColumn("lot", F.xxhash64(F.lit(seed), "doc_id"))
        .orderBy("lot", "doc_id")
        .limit(limit)
    )
    texts = select_keyed_text(docs).join(F.broadcast(sampled), "doc_id")
    return texts.groupBy("lot", "label").agg(F.max("text").alias("text"))


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """The Adam optimiser (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights, learning_rate: float) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._steps = 0
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }

    def step(self, gradients: Weights) -> None:
        self._steps += 1
        for name, gradient in gradients.items():
            self._means[name] += 0.1 * (gradient - self._means[name])
            self._squares[name] += 0.001 * (gradient**2 - self._squares[name])
            first_moment = self._means[name] / (1 - 0.9**self._steps)
            second_moment = self._squares[name] / (1 - 0.999**self._steps)
            self._weights[name] -= (
                self._rate * first_moment / (np.sqrt(second_moment) + 1e-8)
            )


def save_arrays(
    spark: SparkSession, path: str, model_name: str, arrays: Weights
) -> None:
    """Atomically write a model of bounded size as one JSON file. Never overwrites a model with the same name."""
    payload = {
        name: {"type": values.dtype.name, "values": values.tolist()}
        for name, values in arrays.items()
    }
    HadoopDirectory(spark, path).write_note(f"{model_name}.json", json.dumps(payload))


def load_arrays(spark: SparkSession, path: str, model_name: str) -> Weights:
    payload = json.loads(HadoopDirectory(spark, path).read_note(f"{model_name}.json"))
    return {
        name: np.array(array["values"], array["type"])
        for name, array in payload.items()
    }


def score_column(
    score_fn: Callable[[pa.Array], np.ndarray], text: Column | str
) -> Column:
    """Apply a scoring function to a text column on the executors, one chunk at a time."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    np.empty(0),
                    *(score_fn(texts[chunk]) for chunk in split_by_bytes(texts)),
                ]
            )
        )

    return scores(text)
