"""Exact top-k item co-occurrence counts over baskets.

A short basket has a bounded number of pairs. They are aggregated map-side, so only partial counts are
shuffled and hot items do not cause skew. Long baskets are pruned before pairs are generated:

* Duplicate baskets are merged, and items that occur only once overall are dropped.
* Items that occur in exactly the same baskets form an equivalence class (``twins``). They tie as partners
  of any other item, and ties are broken by name. Only the first few items of a class can reach the top k,
  so pairs in which neither item can are skipped.

The remaining work is distributed across tasks in *strips*. A strip is a suffix of a basket in which each
of the first ``leads`` items is paired with every subsequent item.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlane.functions.text import digest
from postlane.operators.pick import top_per_group
from postlane.operators.skew import salted_left_join, get_num_shuffle_partitions
from postlane.scratch import materialise

MIN_COOCCURRENCES = 2
LEADS_PER_STRIP = 32


def top_cooccurring_items(baskets: DataFrame, size: int) -> DataFrame:
    """Return the top ``size`` partners of each ``item``, ranked by co-occurrence count and then by name.

    The ``items`` in each basket must be distinct. Each output row has the ``partner``, its 1-based ``rank``,
    the number of ``shared`` baskets (at least ``MIN_COOCCURRENCES``) and the number of ``baskets`` containing the item.
    """
    baskets = materialise(baskets.select(F.sort_array("items").alias("items")))
    item_counts = (
        baskets.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count("*").alias("baskets"))
    )
    is_short = F.size("items") <= LEADS_PER_STRIP
    short_baskets = baskets.where(is_short).select(
        "items", F.size("items").alias("leads"), F.lit(1).alias("copies")
    )
    pairs = _count_pairs(
        short_baskets.unionByName(
            _split_into_strips(
                _prune_baskets(baskets.where(~is_short), item_counts, size)
            )
        )
    )
    symmetric_pairs = pairs.select(
        F.stack(F.lit(2), "lower", "higher", "higher", "lower").alias(
            "item", "partner"
        ),
        "shared",
    )
    return top_per_group(
        symmetric_pairs, "item", [F.desc("shared"), "partner"], size, "rank"
    ).join(item_counts, "item")


def _prune_baskets(
    long_baskets: DataFrame, item_counts: DataFrame, size: int
) -> DataFrame:
    """Deduplicate baskets, counting them in ``copies``, and drop infrequent items.

    Only the first ``leads`` entries of the resulting ``items`` are top-k candidates.
    """
    distinct_baskets = long_baskets.groupBy("items").agg(F.count("*").alias("copies"))
    keyed_baskets = distinct_baskets.withColumn("basket", digest(F.to_json("items")))
    basket_items = keyed_baskets.select(
        "basket", "copies", F.explode("items").alias("item")
    )
    return (
        salted_left_join(
            basket_items,
            _find_frequent_items(basket_items, item_counts, size),
            "item",
            ["basket"],
        )
        .dropna(subset="is_outranked")
        .groupBy("basket", "copies")
        .agg(
            F.sort_array(F.collect_list(F.struct("is_outranked", "item")))[
                "item"
            ].alias("items"),
            F.count_if(~F.col("is_outranked")).cast("int").alias("leads"),
        )
    )


def _find_frequent_items(
    basket_items: DataFrame, item_counts: DataFrame, size: int
) -> DataFrame:
    """Return the frequent items of long baskets, with ``is_outranked`` set if equivalent items fill the top k."""
    # A 128-bit fingerprint of the set of long baskets containing the item, which avoids collecting that set.
    signature = F.array(
        *[F.bit_xor(F.xxhash64(F.substring("basket", start, 16))) for start in (1, 17)]
    )
    only_in_long_baskets = F.col("long_baskets") == F.col("baskets")
    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.sum("copies").alias("long_baskets"), signature.alias("signature"))
        .join(item_counts.where(F.col("baskets") >= MIN_COOCCURRENCES), "item")
        .select(
            "item",
            F.struct("signature", F.when(~only_in_long_baskets, F.col("item"))).alias(
                "twins"
            ),
        )
    )
    # Keep one extra item per equivalence class, because an item cannot be its own partner.
    candidates = top_per_group(frequent_items, "twins", ["item"], size + 1, "rank")
    return frequent_items.join(candidates, "item", "left").select(
        "item", F.isnull("rank").alias("is_outranked")
    )


def _split_into_strips(baskets: DataFrame) -> DataFrame:
    strip_starts = baskets.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "leads", F.lit(LEADS_PER_STRIP)))
    )
    strips = strip_starts.withColumns(
        {
            "items": F.slice("items", "start", F.size("items")),
            "leads": F.least(
                F.col("leads") - F.col("start") + 1, F.lit(LEADS_PER_STRIP)
            ),
        }
    )
    # Strips are small but expensive to process, so fix the partition count to stop AQE from coalescing by size.
    return strips.repartition(
        get_num_shuffle_partitions(strips.sparkSession), "basket", "start"
    ).select("items", "leads", "copies")


def _count_pairs(strips: DataFrame) -> DataFrame:
    lead_items = strips.select(
        "*", F.posexplode(F.slice("items", 1, F.col("leads"))).alias("place", "lead")
    )
    return (
        lead_items.withColumn(
            "other", F.explode(F.slice("items", F.col("place") + 2, F.size("items")))
        )
        .groupBy(
            F.least("lead", "other").alias("lower"),
            F.greatest("lead", "other").alias("higher"),
        )
        .agg(F.sum("copies").alias("shared"))
        .where(F.col("shared") >= MIN_COOCCURRENCES)
    )
