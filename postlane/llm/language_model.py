"""Text scoring with a smoothed n-gram model stored as sharded Elias-Fano tries.

The model uses interpolated absolute discounting (Ney, Essen and Kneser, 1994) over add-one smoothed unigrams. Its
log10 probabilities are quantised. It grows with the corpus and is never broadcast or collected: each shard is a
file in shared storage, and the texts' n-grams are shuffled to the tasks that memory-map those files.

Most n-grams occur only once, so one Spark row per n-gram would take many times the space of the texts. They are
shuffled in binary packets instead: to their shards for counting, and between shards to look up suffix probabilities.

A text is scored as its words plus an end token, so a null or empty text is one token. Every row is treated as a
separate text, including in training. With no training text, all tokens are unknown and every score is 0.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlane.folders import HadoopDirectory
from postlane.llm.arrays import (
    lengths_to_offsets,
    from_byte_buffer,
    to_byte_buffer,
    downcast_ints,
    offsets_to_parent_indices,
    searchsorted_rows,
    run_offsets,
    run_start_mask,
    scramble,
    split_by_bytes,
    sort_keys,
)
from postlane.llm.discounting import (
    COSTS_PER_DECADE,
    NgramEstimates,
    NgramEstimator,
    extract_ngrams,
)
from postlane.llm.elias_fano import Trie
from postlane.llm.packets import (
    group_by_destination,
    compress,
    decompress,
    pack,
    unpack,
    unpack_in_chunks,
)
from postlane.llm.word_ids import (
    BOUNDARY,
    UNKNOWN,
    Vocabulary,
    iter_blocks,
    get_per_text_values,
    split_into_blocks,
    get_block_tokens,
    build_vocabulary,
    with_word_ids,
)
from postlane.scratch import Shares, materialise, new_scratch_path, working_tables

_WORDS, _NOTE = "words", "model.json"
# A shard's packet holds either its window counts, or suffix lookup requests or responses for one n-gram order.
_PACKETS = "shard bigint, order bigint, sender bigint, packet binary"
_WINDOWS = 0
# Number of splits for writing tries and scoring texts. Each frees its shuffle data before the next starts.
_NUM_SPLITS = 3
# Bytes of requests to sort at a time, so that lookups scan a trie sequentially.
_REQUEST_BYTES = 4 << 20
# Windows per lookup batch, small enough for intermediate results to stay in the CPU cache.
_WINDOW_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SmoothingConfig:
    """Settings for n-grams of up to ``order`` tokens, with ``discount`` of each count redistributed to lower orders.

    With a discount below 1, every training n-gram is stored. At 1 or above, n-grams whose count does not exceed the
    discount are pruned. There is one shard per ``tokens_per_shard`` training tokens, which bounds task memory and
    does not affect scores.
    """

    order: int = 3
    discount: float = 0.75
    tokens_per_shard: int = 1 << 20

    def __post_init__(self) -> None:
        if self.order < 2 or self.discount <= 0:
            raise ValueError(
                "the order must be at least 2 and the discount must be positive"
            )


@dataclass(frozen=True)
class ShardLayout:
    """The trie file locations, and the partitioning of n-grams into shards by their first two words.

    The word of rank ``r`` makes up at most ``1 / r`` of tokens, so its n-grams are spread over ``count / r`` shards.
    """

    folder: str
    count: int
    order: int

    def file(self, shard: int) -> str:
        return f"{self.folder}/trie-{shard:08d}.arrow"

    def of(self, first_word: np.ndarray, second_word: np.ndarray) -> np.ndarray:
        return self.nth(first_word, second_word % self.spread(first_word))

    def spread(self, first_word: np.ndarray) -> np.ndarray:
        return -(-self.count // np.maximum(first_word, 1))

    def nth(self, first_word: np.ndarray, offset: np.ndarray | int) -> np.ndarray:
        return (first_word * 1_000_003 + offset) % self.count

    def words_in(self, shard: int, words: np.ndarray) -> np.ndarray:
        """Return the subset of ``words`` that can start an n-gram in the shard."""
        return words[(shard - self.nth(words, 0)) % self.count < self.spread(words)]


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    shards: ShardLayout

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load the model that ``fit_and_score`` saved at ``path``."""
        model_dir = HadoopDirectory(spark, path)
        metadata = json.loads(model_dir.read_note(_NOTE))
        vocabulary = Vocabulary(
            spark.read.parquet(model_dir.path_of(_WORDS)),
            metadata["tokens"],
            metadata["words"],
        )
        return cls(
            vocabulary,
            ShardLayout(model_dir.path, metadata["shards"], metadata["order"]),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new texts, returning the same columns as ``fit_and_score``."""
        with working_tables() as checkpoint:
            blocks = checkpoint(split_into_blocks(docs, F.lit(False)))
            return _materialise_scores(
                checkpoint(with_word_ids(blocks, self.vocabulary)), self.shards
            )


def fit_and_score(
    docs: DataFrame,
    is_training: Column,
    smoothing: SmoothingConfig = SmoothingConfig(),
    path: str | None = None,
) -> tuple[LanguageModel, DataFrame]:
    """Fit a model on the rows where ``is_training`` is true, then score every row with it.

    The scores contain ``doc_id``, ``is_training``, ``n_tokens``, ``n_known`` (tokens seen in training), and the
    text's log10 probability under the unigram model (``base_score``) and the full model (``score``). The model is
    written to scratch space unless ``path`` gives an unused location in shared storage to save it to.
    """
    model_dir = HadoopDirectory(
        docs.sparkSession, path or new_scratch_path(docs.sparkSession)
    )
    if model_dir.names():
        raise FileExistsError(f"{model_dir.path} is not empty")
    model_dir.make(".")
    with working_tables() as checkpoint_corpus:
        with working_tables() as checkpoint_blocks:
            blocks = checkpoint_blocks(split_into_blocks(docs, is_training))
            vocabulary = build_vocabulary(blocks)
            corpus = checkpoint_corpus(with_word_ids(blocks, vocabulary))
        shards = ShardLayout(
            model_dir.path,
            vocabulary.tokens // smoothing.tokens_per_shard + 1,
            smoothing.order,
        )
        _write_tries(corpus, vocabulary, shards, smoothing.discount)
        if path:
            vocabulary.words.write.parquet(model_dir.path_of(_WORDS))
            sizes = {"tokens": vocabulary.tokens, "words": vocabulary.size}
            model_dir.write_note(
                _NOTE,
                json.dumps(sizes | {"shards": shards.count, "order": shards.order}),
            )
        return LanguageModel(vocabulary, shards), _materialise_scores(corpus, shards)


def _write_tries(
    corpus: DataFrame, vocabulary: Vocabulary, shards: ShardLayout, discount: float
) -> None:
    def write_shard(packets: pa.Table) -> pa.Table:
        levels = [
            (level.grams.T, level.costs.T)
            for level in _estimate_levels(packets, shards.order, shards, estimator)
        ]
        Trie.of(levels).save(shards.file(packets["shard"][0].as_py()))
        return packets.select(["shard"])[:1]

    with Shares(
        corpus.sparkSession, F.col("shard") % _NUM_SPLITS
    ) as splits, working_tables() as checkpoint:
        shard_packets = splits.add(_count_windows_by_shard(corpus, shards))
        estimator = _build_estimator(shard_packets, vocabulary, shards, discount)
        for order in range(3, shards.order + 1):
            shard_packets = splits.add(
                _lookup_suffix_probabilities(shard_packets, order, shards, estimator)
            )
        for split in splits.use_up():
            checkpoint(split.groupBy("shard").applyInArrow(write_shard, "shard bigint"))


def _build_packet_batch(
    packets: pa.Array, shards: np.ndarray, order: int = _WINDOWS, sender: int = 0
) -> pa.RecordBatch:
    orders = np.full(len(packets), order)
    senders = np.full(len(packets), sender)
    return pa.record_batch(
        {"shard": shards, "order": orders, "sender": senders, "packet": packets}
    )


def _iter_shard_packets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    for batch in batches:
        for shard, packet in zip(batch["shard"], batch["packet"]):
            yield shard.as_py(), decompress(packet.as_py())


def _build_estimator(
    window_counts: DataFrame,
    vocabulary: Vocabulary,
    shards: ShardLayout,
    discount: float,
) -> NgramEstimator:
    """Build the estimator. The driver collects one row per distinct word count, plus at most one per shard."""
    discounted_totals = np.zeros(min(shards.count, vocabulary.size + 1))

    def aggregate_bigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, windows in _iter_shard_packets(batches):
            (words, _), counts = extract_ngrams(
                windows[:, : np.searchsorted(windows[0], shards.count)], 2, discount
            )
            offsets = run_offsets(words)
            totals = np.diff(lengths_to_offsets(counts)[offsets])
            yield pa.record_batch(
                {
                    "id": words[offsets[:-1]],
                    "total": totals,
                    "bigrams": np.diff(offsets),
                }
            )

    partial_totals = window_counts.mapInArrow(
        aggregate_bigrams, "id bigint, total bigint, bigrams bigint"
    )
    for word, total, num_bigrams in (
        partial_totals.groupBy("id").sum("total", "bigrams").collect()
    ):
        discounted_totals[word] = total - num_bigrams * discount
    words_by_count = vocabulary.words.groupBy("count", F.col("id") == BOUNDARY)
    count_runs = (
        words_by_count.agg(F.min("id").alias("first_id"))
        .select("first_id", "count")
        .collect()
    )
    return NgramEstimator(
        discount,
        vocabulary.smoothed_tokens,
        *np.array([(UNKNOWN, 0), *sorted(count_runs)]).T,
        discounted_totals,
    )


def _lookup_suffix_probabilities(
    known: DataFrame, order: int, shards: ShardLayout, estimator: NgramEstimator
) -> DataFrame:
    """Look up the probability of each n-gram's suffix (all but its first word) in the shard that holds the suffix.

    Each shard requests a distinct suffix only once, so no suffix can become a hot key.
    """

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, windows in _iter_shard_packets(batches):
            shard_ids, suffixes, _ = _find_distinct_suffixes(
                extract_ngrams(windows, order, estimator.discount)[0], shards
            )
            offsets = run_offsets(shard_ids)
            yield _build_packet_batch(
                pack(downcast_ints(suffixes.T), offsets),
                shard_ids[offsets[:-1]],
                order,
                shard,
            )

    def answer_requests(packets: pa.Table) -> pa.Table:
        *_, level = _estimate_levels(packets, order - 1, shards, estimator)
        requests = packets.filter(packets["order"].to_numpy() == order)
        suffixes, offsets = unpack_in_chunks(
            requests["packet"].combine_chunks(), order - 1
        )
        probabilities = level.probability[
            searchsorted_rows(level.grams, suffixes.T)
        ].astype("<f8")
        responses = from_byte_buffer(
            probabilities.view(np.uint8), offsets * probabilities.itemsize
        )
        return pa.table(
            _build_packet_batch(
                responses,
                requests["sender"].to_numpy(),
                order,
                packets["shard"][0].as_py(),
            )
        )

    request_packets = known.where(F.col("order") == _WINDOWS).mapInArrow(
        build_requests, _PACKETS
    )
    return (
        known.union(request_packets)
        .groupBy("shard")
        .applyInArrow(answer_requests, _PACKETS)
    )


def _find_distinct_suffixes(
    ngrams: np.ndarray, shards: ShardLayout
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted shard IDs of the distinct suffixes, those suffixes, and each n-gram's index into them."""
    shard_ids = shards.of(ngrams[1], ngrams[2])
    distinct, inverse = np.unique(
        sort_keys(shard_ids, *ngrams[1:]), return_inverse=True
    )
    rows = np.empty(len(distinct), np.int64)
    rows[inverse] = np.arange(len(inverse))
    return shard_ids[rows], ngrams[1:].take(rows, axis=1), inverse


def _estimate_levels(
    packets: pa.Table, max_order: int, shards: ShardLayout, estimator: NgramEstimator
) -> Iterator[NgramEstimates]:
    """Estimate one shard's n-grams for each order up to ``max_order``, from its windows and suffix lookup responses."""

    def get_packets(order: int) -> pa.Array:
        return (
            packets.filter(packets["order"].to_numpy() == order)
            .sort_by("sender")["packet"]
            .combine_chunks()
        )

    def get_suffix_probabilities(ngrams: np.ndarray) -> np.ndarray:
        responses, _ = to_byte_buffer(get_packets(len(ngrams)))
        return responses.view("<f8")[_find_distinct_suffixes(ngrams, shards)[2]]

    shared_words = shards.words_in(
        packets["shard"][0].as_py(), np.arange(len(estimator.kept))
    )
    return estimator.levels(
        decompress(get_packets(_WINDOWS)[0].as_py()),
        shared_words,
        max_order,
        get_suffix_probabilities,
    )


def _sliding_windows(tokens: np.ndarray, order: int) -> np.ndarray:
    """Return the ``order`` tokens starting at each position. N-grams stop at a text's end; later tokens are unused."""
    return sliding_window_view(
        downcast_ints(np.append(tokens, np.full(order - 1, BOUNDARY))), order
    )


def _count_windows_by_shard(corpus: DataFrame, shards: ShardLayout) -> DataFrame:
    """Return one packet of training window counts per shard. Windows are padded with ``BOUNDARY`` past a text's end.

    Each block pre-aggregates its windows and sends them to their shard's bin. If a shard would receive more than twice
    the average, its windows are binned by a hash of the whole window instead, to avoid skew.
    """
    width = shards.order + 1

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            is_training = np.repeat(
                get_per_text_values(block, "is_training"),
                get_per_text_values(block, "n_tokens"),
            )
            columns = [
                words[is_training]
                for words in _sliding_windows(get_block_tokens(block), shards.order).T
            ]
            for words, next_words in pairwise(columns[1:]):
                next_words[words == BOUNDARY] = BOUNDARY
            window_counts, hashes = _sum_ngram_counts(
                np.column_stack(columns), np.ones(len(columns[0]), np.uint8), seed=1
            )
            destinations = shards.of(
                window_counts[:, 0].astype(np.int64), window_counts[:, 1]
            )
            is_skewed = (
                np.bincount(destinations) * shards.count > 2 * len(destinations)
            )[destinations]
            destinations[is_skewed] = (hashes[is_skewed] >> np.uint64(32)) % np.uint64(
                shards.count
            )
            rows, offsets, bins = group_by_destination(destinations)
            yield pa.record_batch(
                {"bin": bins, "packet": pack(window_counts.take(rows, axis=0), offsets)}
            )

    def merge_bin_counts(packets: pa.Table) -> pa.Table:
        windows = _merged(
            unpack_in_chunks(packets["packet"].combine_chunks(), width)[0]
        )
        rows, offsets, shard_ids = group_by_destination(
            shards.of(windows[0], windows[1])
        )
        payloads = [
            compress(windows.take(rows[start:stop], axis=1))
            for start, stop in pairwise(offsets)
        ]
        return pa.table(_build_packet_batch(pa.array(payloads, pa.binary()), shard_ids))

    def merge_shard_counts(packets: pa.Table) -> pa.Table:
        payloads = packets["packet"].drop_null().to_pylist()
        if len(payloads) != 1:
            payloads = [
                compress(
                    _merged(
                        np.hstack(
                            [np.empty((width, 0), np.int64), *map(decompress, payloads)]
                        ).T
                    )
                )
            ]
        return pa.table(
            _build_packet_batch(
                pa.array(payloads, pa.binary()), packets["shard"][:1].to_numpy()
            )
        )

    packets = corpus.select("is_training", "n_tokens", "tokens").mapInArrow(
        count_blocks, "bin bigint, packet binary"
    )
    partial_counts = packets.groupBy("bin").applyInArrow(merge_bin_counts, _PACKETS)
    all_shards = corpus.sparkSession.range(shards.count, numPartitions=1).toDF("shard")
    return (
        partial_counts.unionByName(all_shards, True)
        .groupBy("shard")
        .applyInArrow(merge_shard_counts, _PACKETS)
    )


def _merged(window_counts: np.ndarray) -> np.ndarray:
    """Aggregate (window, count) rows into sorted distinct windows and their totals, in columnar layout."""
    sorted_rows = window_counts.take(
        np.argsort(sort_keys(*window_counts.T[:-1])), axis=0
    )
    offsets = run_offsets(*sorted_rows.T[:-1])
    return np.stack(
        [
            *sorted_rows.take(offsets[:-1], axis=0).T[:-1],
            np.diff(lengths_to_offsets(sorted_rows[:, -1])[offsets]),
        ]
    )


def _sum_ngram_counts(
    ngrams: np.ndarray, counts: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in hash order with their total counts as the last column, and their hashes.

    The row index is packed into the low bits of each hash, so a plain sort can replace an argsort. Only the few
    n-grams whose truncated hashes collide are then sorted by their words.
    """
    hashes = reduce(
        lambda acc, words: scramble(acc + words.astype(np.uint64)),
        ngrams.T,
        np.uint64(seed),
    )
    row_mask = np.uint64((1 << len(ngrams).bit_length()) - 1)
    keys = np.sort(hashes & ~row_mask | np.arange(len(ngrams), dtype=np.uint64))
    sort_idx = (keys & row_mask).view(np.int64)
    hashes = keys & ~row_mask
    ngrams = ngrams.take(sort_idx, axis=0)
    counts = counts.take(sort_idx)
    is_first = run_start_mask(*ngrams.T)
    if len(collisions := hashes[is_first & ~run_start_mask(hashes)]):
        rows = np.flatnonzero(np.isin(hashes, collisions))
        sorted_rows = rows[np.lexsort([*ngrams[rows].T, hashes[rows]])]
        ngrams[rows], counts[rows], is_first[rows] = (
            ngrams[sorted_rows],
            counts[sorted_rows],
            run_start_mask(*ngrams[sorted_rows].T),
        )
    run_starts = np.flatnonzero(is_first)
    totals = np.diff(lengths_to_offsets(counts)[np.append(run_starts, len(counts))])
    return (
        np.column_stack([ngrams.take(run_starts, axis=0), downcast_ints(totals)]),
        hashes[run_starts],
    )


def _materialise_scores(corpus: DataFrame, shards: ShardLayout) -> DataFrame:
    splits = (
        corpus.where(F.col("block") % _NUM_SPLITS == split_idx)
        for split_idx in range(_NUM_SPLITS)
    )
    return reduce(
        DataFrame.union,
        [materialise(_compute_scores(split, shards)) for split in splits],
    )


def _compute_scores(corpus: DataFrame, shards: ShardLayout) -> DataFrame:
    """Score each text. Any task can open any trie, so Spark can split a skewed shard's requests across tasks."""
    tokens = corpus.select("block", "n_tokens", "tokens")
    requests = tokens.mapInArrow(
        partial(_build_score_requests, shards=shards),
        "shard bigint, block bigint, packet binary",
    )
    rebalanced = requests.hint("rebalance", "shard").sortWithinPartitions("shard")
    responses = rebalanced.mapInArrow(
        partial(_answer_score_requests, shards=shards), "asker bigint, packet binary"
    )
    schema = "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    return (
        corpus.drop("tokens")
        .groupBy("block")
        .cogroup(responses.groupBy("asker"))
        .applyInArrow(_add_costs, schema)
    )


def _build_score_requests(
    batches: Iterator[pa.RecordBatch], shards: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Route each window to its shard along with its text index, delta-encoded within each packet."""
    for block in iter_blocks(batches):
        windows, lengths = _sliding_windows(
            get_block_tokens(block), shards.order
        ), get_per_text_values(block, "n_tokens")
        sort_idx, offsets, destinations = group_by_destination(
            shards.of(windows[:, 0].astype(np.int64), windows[:, 1])
        )
        text_idx = np.repeat(np.arange(len(lengths)), lengths)[sort_idx]
        deltas = np.diff(text_idx, prepend=0)
        deltas[offsets[:-1]] = text_idx[offsets[:-1]]
        packets = pack(
            np.column_stack(
                [*(words[sort_idx] for words in windows.T), downcast_ints(deltas)]
            ),
            offsets,
        )
        block_ids = np.full(len(packets), block["block"][0].as_py())
        yield pa.record_batch(
            {"shard": destinations, "block": block_ids, "packet": packets}
        )


def _answer_score_requests(
    batches: Iterator[pa.RecordBatch], shards: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """For each request packet, yield a response packet with the total cost of its windows per text."""
    for batch in batches:
        for start, stop in pairwise(run_offsets(batch["shard"].to_numpy()).tolist()):
            trie = Trie.open(shards.file(batch["shard"][start].as_py()))
            requests = batch[start:stop]
            for chunk in split_by_bytes(requests["packet"], _REQUEST_BYTES):
                records, offsets = unpack_in_chunks(
                    requests["packet"][chunk], shards.order + 1
                )
                costs = _lookup_costs(trie, records)
                packet_idx = offsets_to_parent_indices(offsets)
                delta_sums = np.append(0, np.cumsum(records[:, -1]))
                text_idx = delta_sums[1:] - delta_sums[offsets[packet_idx]]
                run_starts = run_offsets(packet_idx, text_idx)[:-1]
                totals = np.add.reduceat(costs, run_starts)
                responses = np.column_stack(
                    [
                        text_idx[run_starts],
                        np.maximum(totals, 0),
                        np.maximum(-totals, 0),
                    ]
                )
                packets = pack(responses, np.searchsorted(run_starts, offsets))
                yield pa.record_batch(
                    {"asker": requests["block"][chunk], "packet": packets}
                )


def _lookup_costs(trie: Trie, windows: np.ndarray) -> np.ndarray:
    sort_idx = np.argsort(sort_keys(windows[:, 0], windows[:, 1]))
    costs = np.empty(len(windows), np.int64)
    for start in range(0, len(sort_idx), _WINDOW_BATCH_SIZE):
        batch_rows = sort_idx[start : start + _WINDOW_BATCH_SIZE]
        totals = np.zeros(len(batch_rows), np.int64)
        for rows, (cost, fallback_cost, backoff_cost) in trie.walk(
            windows.take(batch_rows, axis=0)
        ):
            totals[rows] += cost - fallback_cost + backoff_cost
        costs[batch_rows] = totals
    return costs


def _add_costs(block: pa.Table, answers: pa.Table) -> pa.Table:
    text_idx, positive_costs, negative_costs = unpack(
        answers["packet"].combine_chunks(), 3
    )[0].T
    columns = {
        name: block[name][0].values for name in block.column_names if name != "block"
    }
    return pa.table(
        columns
        | {
            "score": np.bincount(text_idx, negative_costs - positive_costs)
            / COSTS_PER_DECADE
        }
    )
