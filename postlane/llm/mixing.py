"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source is assigned a target word count and is repeated for as many full epochs as fit within it. The remainder
is filled by sampling: documents are ranked by random odds divided by their inclusion odds, and selected in rank order
as long as that brings the source closer to its target. The error is therefore at most half a document. Only
DataFrame functions are used, and the sample is deterministic for a given seed and set of documents.

A document's size is its number of whitespace-separated words; null text has size zero. Documents without words are
never selected. Rows with a null source are treated as a separate source. Duplicate documents all count towards the
size and are sampled together, as are documents with tied ranks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlane.llm.documents import WORD, null_to_empty
from postlane.operators.ordering import sort_with_positions
from postlane.operators.skew import broadcast_or_salted_join
from postlane.scratch import materialise, working_tables


@dataclass(frozen=True)
class MixConfig:
    """Size and sampling settings for a corpus mix.

    The total word budget is ``volume`` times the corpus word count. Each source is capped at ``max_epochs`` times its
    own word count, and any shortfall is redistributed to the others by weight. A document that is ``k`` times as long
    as its source's average, for ``k`` above 1, has its inclusion odds divided by ``k ** length_damping``, so that a few
    very long documents are less likely to dominate the sample.
    """

    volume: float = 1.0
    max_epochs: int = 2
    length_damping: float = 0.5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_epochs < 1 or self.length_damping < 0:
            raise ValueError(
                "volume and length_damping must not be negative, and max_epochs must be at least 1"
            )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``weight_cycle``, in code point order with nulls last."""
    sources = sort_with_positions(
        docs.select("source").distinct(), [F.col("source").asc_nulls_last()]
    )
    weight_index = ((F.col("sort_position") - 1) % len(weight_cycle)).cast("int")
    return sources.select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[weight_index].alias("weight"),
    )


class CorpusMix:
    """A weighted sample of a corpus with a ``source`` column, given a table of ``weight`` per ``source``.

    Sources without a positive weight contribute no documents. Multiple weights for the same source are summed.
    """

    def __init__(
        self, docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
    ) -> None:
        self._docs, self._recipe = docs, config
        self._sizes = materialise(self._measured("doc_id"))
        with working_tables() as store:
            sources = store(_join_source_weights(self._sizes, weights))
            targets = store(sources.withColumn("target", self._target(sources)))
            self._sources = materialise(
                targets.join(self._cuts(targets), "stratum", "left")
            )

    def allocation(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` (in words) and ``copies`` per row."""
        sampled_words = (F.col("copies") * F.col("size")).alias("taken")
        return self._drawn(self._sizes).select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies"
        )

    def rows(self, epoch_column: str = "epoch") -> DataFrame:
        """Return the mixed corpus, with one row per sampled copy.

        Copies are numbered from 1 in ``epoch_column``, which replaces any existing column of that name.
        """
        allocated = self._drawn(self._measured(F.struct("*").alias("row")))
        copies = allocated.select(
            "row", F.posexplode(F.array_repeat(F.lit(True), F.col("copies")))
        )
        doc_columns = [
            F.col("row")[name].alias(name)
            for name in self._docs.columns
            if name.lower() != epoch_column.lower()
        ]
        return copies.select(*doc_columns, (F.col("pos") + 1).alias(epoch_column))

    def _measured(self, passthrough_column: Column | str) -> DataFrame:
        """Select the given column, a non-null source key (``stratum``), ``size`` and a uniform ``lot`` in (0, 1)."""
        text = null_to_empty(F.col("text"))
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(self._recipe.seed), F.col("doc_id").cast("bigint"), text),
            12,
        )
        word_count = F.regexp_count(text, F.lit(WORD)).cast("bigint")
        return self._docs.select(
            passthrough_column,
            _stratum(),
            word_count.alias("size"),
            ((hash_bits + 0.5) / 2.0**52).alias("lot"),
        )

    def _target(self, sources: DataFrame) -> Column:
        """Compute word targets by water-filling: raise the words per unit weight until no new source hits its cap."""
        max_words = (F.col("source_size") * self._recipe.max_epochs).cast("double")
        words_per_weight, prev_num_capped = 0.0, -1
        while True:
            is_capped = (F.col("weight") > 0) & (
                F.col("weight") * words_per_weight >= max_words
            )
            num_capped, total_words, capped_words, uncapped_weight = sources.agg(
                F.count_if(is_capped),
                F.sum("source_size"),
                F.sum(F.when(is_capped, max_words).otherwise(0.0)),
                F.sum(F.when(~is_capped, F.col("weight"))),
            ).first()
            if num_capped == prev_num_capped or not uncapped_weight:
                return F.least(max_words, F.col("weight") * words_per_weight)
            words_per_weight = max(
                words_per_weight,
                (self._recipe.volume * total_words - capped_words) / uncapped_weight,
            )
            prev_num_capped = num_capped

    def _ranked(self, sizes: DataFrame, sources: DataFrame) -> DataFrame:
        """Add the full epoch count (``whole``), the words left to sample (``remain``) and the Pareto ``rank``."""
        df = broadcast_or_salted_join(sizes, sources, "stratum", ["lot"])
        source_words = F.greatest("source_size", F.lit(1))
        df = df.withColumn("whole", F.floor(F.col("target") / source_words))
        df = df.withColumn("remain", F.col("target") - F.col("whole") * source_words)
        df = df.withColumn(
            "source_odds", F.try_divide("remain", source_words - F.col("remain"))
        )
        length_ratio = F.greatest(
            F.col("size") * F.col("documents") / source_words, F.lit(1.0)
        )
        inclusion_odds = F.col("source_odds") / F.pow(
            length_ratio, self._recipe.length_damping
        )
        rank = F.try_divide(F.col("lot") / (1 - F.col("lot")), inclusion_odds)
        return df.withColumn(
            "rank", F.when((F.col("size") > 0) & (F.col("remain") > 0), rank)
        )

    def _cuts(self, targets: DataFrame) -> DataFrame:
        """Compute the rank cutoff for each source's sample.

        To avoid sorting an entire source, its ranks are aggregated into ``sqrt(documents)`` bins, and only the bin
        that contains the cutoff is sorted.
        """
        odds = F.col("rank") * F.col("source_odds")
        ranked = self._ranked(self._sizes, targets).where(F.col("rank").isNotNull())
        ranked = ranked.withColumn(
            "bin", F.floor((1 - 1 / (1 + odds)) * F.sqrt("documents"))
        )

        def compute_remaining_budget(df: DataFrame, order_column: str) -> DataFrame:
            totals = df.groupBy("stratum", "remain", order_column).agg(
                F.sum("size").alias("words")
            )
            running_total = F.sum("words").over(
                Window.partitionBy("stratum").orderBy(order_column)
            )
            return totals.withColumn(
                "remain", F.col("remain") - (running_total - F.col("words"))
            )

        bins = compute_remaining_budget(ranked, "bin")
        cutoff_bins = bins.where(
            (F.col("remain") > 0) & (F.col("remain") <= F.col("words"))
        ).drop("words")
        candidates = compute_remaining_budget(
            ranked.drop("remain").join(cutoff_bins, ["stratum", "bin"]), "rank"
        )
        is_sampled = F.col("remain") >= F.col("words") / 2
        return candidates.groupBy("stratum").agg(
            F.min("rank").alias("taken_below"),
            F.max(F.when(is_sampled, F.col("rank"))).alias("taken_up_to"),
        )

    def _drawn(self, sizes: DataFrame) -> DataFrame:
        is_sampled = (F.col("rank") < F.col("taken_below")) | (
            F.col("rank") <= F.col("taken_up_to")
        )
        copies = F.when(
            F.col("size") > 0, F.col("whole") + F.when(is_sampled, 1).otherwise(0)
        ).otherwise(0)
        return self._ranked(sizes, self._sources).withColumn(
            "copies", copies.cast("int")
        )


def _stratum() -> Column:
    return F.struct(F.col("source").cast("string").alias("source")).alias("stratum")


def _join_source_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    totals = sizes.groupBy("stratum").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    source_weights = (
        weights.where(F.col("weight") > 0)
        .groupBy(_stratum())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    return totals.join(source_weights, "stratum", "left").fillna({"weight": 0.0})
