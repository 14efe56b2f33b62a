"""Score documents with a GRU language model trained on the corpus itself.

A document is tokenized into its ASCII-lowercased words plus one end token. Training token counts are exact. The most
frequent words get dedicated network symbols. All other words are hashed by prefix into shared symbols, whose
probability is split in proportion to the words' add-one smoothed counts. The model is therefore a distribution over
the full vocabulary plus out-of-vocabulary words, and equals the unigram model before training.

Training makes one pass over the documents, split into phases. In each phase, all shards start from the same weights
and train on their own documents, then Spark averages the weights. The token count determines the number of shards, and
a hash determines each document's shard and its order within it, so the model is reproducible on any cluster.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heapreplace
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm import gru
from skyledger.llm.batches import (
    lengths_to_offsets,
    concat_ranges,
    get_string_buffers,
    split_words,
    iter_deterministic_text_chunks,
    iter_text_chunks,
)
from skyledger.llm.tables import broadcast_with_classes, staged

# (share of documents, learning rate) per phase. A short first phase keeps the shards' weights from diverging.
TRAINING_PHASES = ((1, 0.02), (3, 0.01), (12, 0.004))
MAX_BROADCAST_WORDS = 250_000
# Approximate number of tokens per shard, summed over all phases.
SHARD_TOKENS = 8_000_000

_NUM_SHARED_SYMBOLS = 384
_FIRST_SHARED_SYMBOL = gru.NUM_SYMBOLS - _NUM_SHARED_SYMBOLS
_NUM_DEDICATED_SYMBOLS = _FIRST_SHARED_SYMBOL - 1
_MAX_BROADCAST_WORD_LENGTH = 40
_CHUNK_BYTES = 12 << 20
_MAX_LANES = 256
_MIN_UPDATES = 48
# Words are never empty, so the empty string can represent the end token in the word counts.
_END_TOKEN = ""

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class Vocabulary:
    """Exact training token counts. ``frequent`` has the top words by descending count; ``all_words`` has them all."""

    all_words: DataFrame
    frequent: pa.Table
    tokens: int
    distinct: int
    ends: int

    @property
    def shortlist(self) -> pa.Array:
        """The words that have a dedicated symbol."""
        return pa.array(
            self.frequent["word"][:_NUM_DEDICATED_SYMBOLS].to_pylist(), pa.string()
        )


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. For each symbol, ``masses`` holds the sum of its words' add-one smoothed counts."""

    vocabulary: Vocabulary
    masses: np.ndarray
    network: gru.Network


def _tokenize(chunk: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(chunk["text"]))


def _lookup_word_ranks(words: pa.Array, frequent_words: pa.Array) -> np.ndarray:
    """Return each word's index in ``frequent_words``, or -1 if it is absent."""
    return pc.index_in(words, frequent_words).fill_null(-1).to_numpy()


def _words_to_symbols(words: pa.Array, ranks: np.ndarray) -> np.ndarray:
    data, offsets = get_string_buffers(words)
    first_byte = data[offsets[:-1]]
    second_byte = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
    shared_symbols = (
        _FIRST_SHARED_SYMBOL
        + (first_byte.astype(np.int32) * 29 + second_byte) % _NUM_SHARED_SYMBOLS
    )
    return np.where(
        (ranks >= 0) & (ranks < _NUM_DEDICATED_SYMBOLS), ranks + 1, shared_symbols
    ).astype(np.int16)


def _get_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return the ``limit`` most frequent words, using a cutoff from the count histogram to avoid sorting rare words."""
    histogram = sorted(
        counts.groupBy("count").agg(F.count("*")).collect(), reverse=True
    )
    cumulative_words = accumulate(num_words for _, num_words in histogram)
    cutoff = next(
        (
            count
            for (count, _), num_words in zip(histogram, cumulative_words)
            if num_words >= limit
        ),
        0,
    )
    return (
        counts.filter(F.col("count") >= cutoff)
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
        .combine_chunks()
    )


def _build_vocabulary(texts: DataFrame, broadcast_words: int) -> Vocabulary:
    def count_tokens(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            yield pa.record_batch(
                pc.value_counts(_tokenize(chunk)[0]).flatten(), ["word", "count"]
            )
            yield pa.record_batch({"word": [_END_TOKEN], "count": [chunk.num_rows]})

    word, count = F.col("word"), F.col("count")
    chunk_counts = texts.mapInArrow(count_tokens, "word string, count long")
    counts = staged(chunk_counts.groupBy(word).agg(F.sum(count).alias("count")))
    num_tokens, num_distinct, num_end_tokens = counts.agg(
        F.sum(count), F.count("*"), F.sum(F.when(word == _END_TOKEN, count))
    ).first()
    short_words = counts.filter(
        F.octet_length(word).between(1, _MAX_BROADCAST_WORD_LENGTH)
    )
    frequent_words = _get_top_words(
        short_words, max(broadcast_words, _NUM_DEDICATED_SYMBOLS)
    )
    return Vocabulary(
        counts, frequent_words, num_tokens or 0, num_distinct, num_end_tokens or 0
    )


def _compute_symbol_masses(vocabulary: Vocabulary) -> np.ndarray:
    shortlist = vocabulary.shortlist

    def encode_words(batches: Batches) -> Batches:
        for batch in batches:
            words = batch["word"]
            yield pa.record_batch(
                {
                    "symbol": _words_to_symbols(
                        words, _lookup_word_ranks(words, shortlist)
                    ),
                    "count": batch["count"],
                }
            )

    encoded_counts = vocabulary.all_words.filter(
        F.col("word") != _END_TOKEN
    ).mapInArrow(encode_words, "symbol short, count long")
    masses = np.zeros(gru.NUM_SYMBOLS)
    masses[gru.END_SYMBOL] = vocabulary.ends + 1
    # Reserve one count in each shared symbol for out-of-vocabulary words.
    masses[_FIRST_SHARED_SYMBOL:] = 1
    for symbol, mass in (
        encoded_counts.groupBy("symbol").agg(F.sum(F.col("count") + 1)).collect()
    ):
        masses[symbol] += mass
    return masses


def _build_training_lanes(symbols: np.ndarray) -> np.ndarray:
    """Split symbols into equal-length lanes, each prefixed with its preceding symbol. The last lane wraps around."""
    num_lanes = min(max(len(symbols) // (gru.WINDOW * _MIN_UPDATES), 1), _MAX_LANES)
    num_steps = -(-len(symbols) // num_lanes)
    lanes = np.resize(symbols, (num_lanes, num_steps))
    return np.column_stack(
        [np.append(gru.END_SYMBOL, lanes[:-1, -1]).astype(lanes.dtype), lanes]
    ).T


def _shard_texts(docs: DataFrame, shards: int, seed: int) -> DataFrame:
    """Return one deterministically sorted partition per shard. Hashing ids too spreads duplicate texts over shards."""
    return (
        docs.select("text", F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"))
        .repartitionById(shards, F.pmod("draw", F.lit(shards)).cast("int"))
        .sortWithinPartitions("draw", "text")
        .select("text")
    )


def _train_phase(
    texts: DataFrame, network: gru.Network, shortlist: pa.Array, learning_rate: float
) -> gru.Network:
    def train_shard(batches: Batches) -> Batches:
        trainer = gru.Trainer(network, learning_rate)
        num_tokens = 0
        for chunk in iter_deterministic_text_chunks(batches, _CHUNK_BYTES):
            words, words_per_doc = _tokenize(chunk)
            symbols = np.insert(
                _words_to_symbols(words, _lookup_word_ranks(words, shortlist)),
                np.cumsum(words_per_doc),
                gru.END_SYMBOL,
            )
            trainer.learn(_build_training_lanes(symbols))
            num_tokens += len(symbols)
        if num_tokens:
            yield pa.record_batch(
                {"tokens": [num_tokens], "weights": [trainer.network.flat]}
            )

    # Sum as decimals: unlike with doubles, the result does not depend on aggregation order.
    weighted_param = (F.col("weight").cast("double") * F.col("tokens")).cast(
        "decimal(38, 18)"
    )
    avg_weights = (
        texts.mapInArrow(train_shard, "tokens long, weights array<float>")
        .select("tokens", F.posexplode("weights").alias("index", "weight"))
        .groupBy("index")
        .agg((F.sum(weighted_param).cast("double") / F.sum("tokens")).alias("weight"))
        .toArrow()
        .sort_by("index")
    )
    return (
        network.with_weights(avg_weights["weight"].to_numpy().astype(np.float32))
        if len(avg_weights)
        else network
    )


def fit_language_model(
    docs: DataFrame,
    hidden_size: int = 16,
    embedding_dim: int = 8,
    seed: int = 0,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> LanguageModel:
    """Fit the vocabulary and network on the full ``text`` of every row, including duplicates. Nulls count as empty.

    Only ``broadcast_words`` short words are collected to the driver, and this limit does not affect scores. The weights
    depend on the ``doc_id`` and ``text`` values, not on row order or partitioning. Empty input produces an untrained
    model with an empty vocabulary.
    """
    vocabulary = _build_vocabulary(docs.select("text"), broadcast_words)
    num_shards = max(math.ceil(vocabulary.tokens / SHARD_TOKENS), 1)
    masses = _compute_symbol_masses(vocabulary)
    network = gru.Network.from_masses(masses, hidden_size, embedding_dim, seed)
    phase_shares, learning_rates = zip(*TRAINING_PHASES)
    bucket = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(sum(phase_shares)))
    for (start, end), learning_rate in zip(
        pairwise(accumulate(phase_shares, initial=0)), learning_rates
    ):
        texts = _shard_texts(
            docs.filter((bucket >= start) & (bucket < end)), num_shards, seed
        )
        network = _train_phase(texts, network, vocabulary.shortlist, learning_rate)
    return LanguageModel(vocabulary, masses, network)


def _compute_document_log_probs(
    network: gru.Network, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each document's log probability, packing whole documents longest first into the least loaded lane."""
    lane_heap = [
        (0, lane) for lane in range(min(len(symbols) // lengths.max(), _MAX_LANES))
    ]
    starts, lane_ids = np.empty((2, len(lengths)), np.int64)
    for doc_index in np.argsort(-lengths):
        starts[doc_index], lane_ids[doc_index] = heapreplace(
            lane_heap, (lane_heap[0][0] + int(lengths[doc_index]), lane_heap[0][1])
        )
    max_lane_length = max(lane_heap)[0]
    packed = np.full(
        (len(lane_heap), max_lane_length + 1), gru.END_SYMBOL, symbols.dtype
    )
    packed.ravel()[
        concat_ranges(lane_ids * (max_lane_length + 1) + starts + 1, lengths)
    ] = symbols
    log_probs = gru.log_probabilities(network, packed.T).T
    return np.array(
        [
            log_probs[lane, start : start + length].sum()
            for lane, start, length in zip(lane_ids, starts, lengths)
        ]
    )


def _score_chunk(
    chunk: pa.RecordBatch,
    frequent_words: pa.Table,
    masses: np.ndarray,
    network: gru.Network,
) -> pa.RecordBatch:
    """Compute partial scores per document and list the ``rare`` words whose counts still need to be joined."""
    words, words_per_doc = _tokenize(chunk)
    ranks = _lookup_word_ranks(words, frequent_words["word"].combine_chunks())
    symbols = np.insert(
        _words_to_symbols(words, ranks), np.cumsum(words_per_doc), gru.END_SYMBOL
    )
    log_masses = np.add.reduceat(
        np.log(np.maximum(masses, 1))[symbols],
        lengths_to_offsets(words_per_doc + 1)[:-1],
    )
    doc_indices = np.repeat(np.arange(len(words_per_doc)), words_per_doc)
    log_counts = np.append(np.log1p(frequent_words["count"].to_numpy()), 0.0)[ranks]
    rare_per_doc = np.bincount(doc_indices[ranks < 0], minlength=len(words_per_doc))
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "n_tokens": words_per_doc + 1,
            "log_counts": np.bincount(
                doc_indices, log_counts, len(words_per_doc)
            ).astype(float),
            "log_context": _compute_document_log_probs(
                network, symbols, words_per_doc + 1
            )
            - log_masses,
            "rare": pa.ListArray.from_arrays(
                lengths_to_offsets(rare_per_doc), words.filter(ranks < 0)
            ),
        }
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two log10 scores for each row.

    ``score`` is the log probability of the full text under the model, and ``base_score`` is the same under the add-one
    smoothed unigram model. Null or empty text is scored as a single end token. Rows are scored independently, even when
    ids or entire rows are duplicated. Other columns are ignored, and empty input returns no rows.
    """
    vocabulary = model.vocabulary
    broadcast_params = broadcast_with_classes(
        docs.sparkSession, (vocabulary.frequent, model.masses, model.network)
    )

    def score_chunks(batches: Batches) -> Batches:
        for chunk in iter_text_chunks(batches, _CHUNK_BYTES):
            yield _score_chunk(chunk, *broadcast_params.value)

    schema = "doc_id long, n_tokens long, log_counts double, log_context double, rare array<string>"
    partial_scores = staged(
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(score_chunks, schema)
        .withColumns({"row": F.monotonically_increasing_id(), "n_rare": F.size("rare")})
    )
    rare_word_stats = (
        partial_scores.select("row", F.explode("rare").alias("word"))
        .join(vocabulary.all_words.hint("merge"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("n_rare_known"),
            F.sum(F.log1p("count")).alias("rare_log_counts"),
        )
    )
    n_tokens = F.col("n_tokens")
    n_unknown = (
        F.col("n_rare")
        - F.coalesce("n_rare_known", F.lit(0))
        + int(vocabulary.ends == 0)
    )
    log_counts = (
        F.col("log_counts")
        + F.coalesce("rare_log_counts", F.lit(0.0))
        + math.log1p(vocabulary.ends)
    )
    log_total = math.log(vocabulary.tokens + vocabulary.distinct + 1)
    return partial_scores.join(rare_word_stats, "row", "left").select(
        "doc_id",
        n_tokens,
        (n_tokens - n_unknown).alias("n_known"),
        ((log_counts - n_tokens * log_total) / math.log(10)).alias("base_score"),
        ((log_counts + F.col("log_context")) / math.log(10)).alias("score"),
    )
