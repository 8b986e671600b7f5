"""Predict categories for uncategorised posts from their words and tags.

The model is naive Bayes, with each category smoothed towards the overall distribution. It is trained on all training
posts, terms and categories, and is stored as a table with one row per observed (term, category) pair. Each row's
weight is based on the category's share of the posts containing the term, with no minimum threshold. Posts are matched
to the model with a salted join, and neither side is collected onto a single node.

Scoring expands each post to one weight per term and category, so the expanded rows are never shuffled. Posts are
hash-partitioned into batches, each batch looks up each term once, and one task explodes and sums a batch's weights.
"""

import json
import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlane.folders import HadoopDirectory
from postlane.functions.text import normalised_label
from postlane.operators.skew import (
    salted_left_join,
    get_num_shuffle_partitions,
    with_key_totals,
)
from postlane.scratch import materialise, stored

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
# Each category is smoothed with this fraction of the overall training term counts.
SMOOTHING = 0.2
# Target number of votes (post, term, category rows) per batch. Bounds task memory without affecting predictions.
VOTES_PER_BATCH = 1 << 21

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_ACCURACY_REPORT_FILE = "accuracy.json"


@dataclass(frozen=True)
class CategoryModel:
    """A trained model. ``terms`` holds the ``points`` per ``term`` and ``category``, and the category's ``penalty``.

    ``is_first`` flags one row per term. Posts with no known terms default to ``commonest``, the most frequent category.
    """

    terms: DataFrame
    commonest: str


def _build_examples(served: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "title", "description", "tags")),
        F.lit(_WORD_PATTERN),
        0,
    )
    tags = F.transform(
        F.array_compact("tags"), lambda tag: F.concat(F.lit("#"), F.lower(F.trim(tag)))
    )
    label = normalised_label(F.col("category"))
    return served.select(
        "site_index",
        label.alias("known_category"),
        F.array_distinct(F.concat(words, F.coalesce(tags, F.array()))).alias("terms"),
        (label.isNotNull() & (F.col("site_index") % HOLDOUT_MODULUS != 0)).alias(
            "is_training"
        ),
    )


def _quantise_log_likelihood(share: Column) -> Column:
    """Return the log-likelihood as a fixed-point integer, so sums do not depend on aggregation order."""
    return F.round(F.log1p(share / SMOOTHING) * 1_000_000).cast("bigint")


def train(served: DataFrame, path: str) -> CategoryModel | None:
    """Train and save a model on labelled posts, holding out every fifth index. Return None if no posts remain."""
    training = (
        _build_examples(served)
        .where("is_training")
        .withColumnRenamed("known_category", "category")
    )
    most_frequent = (
        training.groupBy("category")
        .count()
        .orderBy(F.desc("count"), "category")
        .first()
    )
    if most_frequent is None:
        return None
    with stored(
        training.withColumn("term", F.explode("terms"))
        .groupBy("term", "category")
        .count()
    ) as term_counts:
        total_count = term_counts.agg(F.sum("count")).first()[0] or 1
        penalties = term_counts.groupBy("category").agg(
            _quantise_log_likelihood(F.sum("count") / total_count).alias("penalty")
        )
        totals = F.sum("count").alias("posts"), F.min("category").alias(
            "first_category"
        )
        term_stats = with_key_totals(term_counts, "term", ["category"], *totals)
        points = _quantise_log_likelihood(F.col("count") / (F.col("posts") + 1)).alias(
            "points"
        )
        is_first = (F.col("category") == F.col("first_category")).alias("is_first")
        weights = term_stats.select("term", "category", points, is_first)
        salted_left_join(weights, penalties, "category", ["term"]).write.parquet(path)
    return CategoryModel(served.sparkSession.read.parquet(path), most_frequent.category)


def _estimate_batch_count(posts: DataFrame, model: CategoryModel) -> int:
    """Derive the batch count from the number of scoring rows, without generating them. Unknown terms count as one."""
    term_counts = (
        posts.select(F.explode_outer("terms").alias("term")).groupBy("term").count()
    )
    categories_per_term = model.terms.groupBy("term").agg(
        F.count("*").alias("categories")
    )
    num_rows = (
        term_counts.join(categories_per_term, "term", "left")
        .agg(F.sum(F.col("count") * F.coalesce("categories", F.lit(1))))
        .first()[0]
    )
    return max(
        (num_rows or 0) // VOTES_PER_BATCH + 1,
        get_num_shuffle_partitions(posts.sparkSession),
    )


def predict(model: CategoryModel | None, served: DataFrame) -> DataFrame:
    """Return the ``predicted_category`` and any ``known_category`` for each post outside the training set."""
    examples = _build_examples(served).where(~F.col("is_training"))
    if model is None:
        return examples.select(
            "site_index",
            "known_category",
            F.lit(None).cast("string").alias("predicted_category"),
        )
    post_columns = ["site_index", "known_category"]
    num_batches = _estimate_batch_count(examples, model)
    batch_id = F.pmod(F.xxhash64("site_index"), F.lit(num_batches)).cast("int")
    partitioned = examples.withColumn("batch", batch_id).repartitionById(
        num_batches, "batch"
    )
    post_terms = partitioned.select(
        "batch",
        F.struct(*post_columns).alias("post"),
        F.explode_outer("terms").alias("term"),
    )
    posts_by_term = post_terms.groupBy("batch", "term").agg(
        F.collect_list("post").alias("posts")
    )
    weight = F.struct("category", "points", "penalty", "is_first")
    weights_by_term = model.terms.groupBy("term").agg(
        F.collect_list(weight).alias("votes")
    )
    joined = salted_left_join(
        posts_by_term, weights_by_term, "term", ["batch"]
    ).repartitionById(num_batches, "batch")
    exploded = joined.select("batch", "votes", F.inline("posts")).select(
        "batch", *post_columns, F.inline_outer("votes")
    )
    category_totals = exploded.groupBy("batch", *post_columns, "category").agg(
        F.count_if("is_first").alias("voters"),
        F.max("penalty").alias("penalty"),
        F.sum("points").alias("points"),
    )
    matched_term_count = F.sum("voters").over(
        Window.partitionBy("batch", *post_columns)
    )
    scores = category_totals.withColumn(
        "deficit", matched_term_count * F.col("penalty") - F.col("points")
    )
    candidate = F.when(F.col("category").isNotNull(), F.struct("deficit", "category"))
    best_category = F.coalesce(F.min(candidate)["category"], F.lit(model.commonest))
    return (
        scores.groupBy("batch", *post_columns)
        .agg(best_category.alias("predicted_category"))
        .drop("batch")
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the prediction accuracy on posts with a known category, or None if there are none."""
    return predictions.agg(
        F.avg((F.col("predicted_category") == F.col("known_category")).cast("int"))
    ).first()[0]


def _upgrade_legacy_terms(terms: DataFrame) -> DataFrame:
    """Convert a legacy model with a ``votes`` array per term to the current schema."""
    if "votes" not in terms.columns:
        return terms
    log.warning(
        "the stored category model lacks all shares below 1%; train into a new folder to have them"
    )
    weights = terms.select("term", F.posexplode("votes").alias("place", "vote"))
    return weights.select("term", "vote.*", (F.col("place") == 0).alias("is_first"))


def predict_categories(served: DataFrame, folder: str) -> DataFrame:
    """Predict categories with the model in ``folder``, training and saving one first if none exists.

    A newly trained model's held-out accuracy is logged and saved alongside it in ``accuracy.json``.
    """
    spark = served.sparkSession
    model_dir = HadoopDirectory(spark, folder)
    if model_dir.has(_ACCURACY_REPORT_FILE):
        report = json.loads(model_dir.read_note(_ACCURACY_REPORT_FILE))
        terms = _upgrade_legacy_terms(
            spark.read.parquet(model_dir.path_of(report["model"]))
        )
        return predict(CategoryModel(terms, report["commonest"]), served)
    model_name = f"model-{uuid.uuid4().hex}"
    model = train(served, model_dir.path_of(model_name))
    predictions = materialise(predict(model, served))
    if model:
        report = {
            "model": model_name,
            "commonest": model.commonest,
            "held_out_accuracy": held_out_accuracy(predictions),
        }
        model_dir.write_note(_ACCURACY_REPORT_FILE, json.dumps(report))
        log.info(
            "trained a category model with a held-out accuracy of %s",
            report["held_out_accuracy"],
        )
    return predictions
