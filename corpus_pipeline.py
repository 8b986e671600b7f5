"""Build a training mix from raw documents using five ``postlane.llm`` stages.

Each stage takes the Spark session, the previous stage's output and the dataset directory. The four filter stages
return rows unchanged, with all columns intact. Handling of nulls, duplicates and empty tables is defined by the
underlying operators.
"""

from pyspark.sql import DataFrame, SparkSession

from postlane.llm.decontamination import drop_contaminated
from postlane.llm.exact_dedup import drop_exact_duplicates
from postlane.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from postlane.llm.queries import build_production_mix, read_table, train_toxicity_model
from postlane.llm.toxicity import drop_toxic
from postlane.scratch import IterationCheckpointer


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on the documents and labels in ``sf_dir``."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def without_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per copy of each document in the training mix, numbered by ``epoch``."""
    return build_production_mix(docs).rows()


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("jaccard_join", without_near_copies),
    ("decontamination", without_benchmark_text),
    ("source_mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer(spark)
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs
