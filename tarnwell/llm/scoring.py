"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) under a model of the corpus.

Each word is predicted from its left and right context, and a document's score is the sum of those
conditional log-probabilities. Fluent text scores higher per word than lists, noise or out-of-domain
text, so the score can be used to rank or filter a corpus.

A class-factored softmax (Goodman, 2001) gives every word its own probability with no vocabulary
cutoff: P(word | context) = P(class | context) * P(word | class). The most frequent words each have
their own class, and the rest are bucketed by suffix. A window network learns the first factor from
all words in the corpus. The second comes from the word counts, which stay in a distributed table;
only a bounded number of frequent words is broadcast, and the long tail is looked up with a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    floor,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from tarnwell.llm.blocks import (
    Columns,
    iter_blocks,
    map_text_blocks,
    salted_lookup_join,
    map_batches,
    get_utf8_texts,
)
from tarnwell.llm.window_network import Adam, NetworkShape, WindowNetwork
from tarnwell.llm.words import TokenizedTexts, combine_hashes, to_list_array
from tarnwell.sources.scratch import materialize

# How many of the most frequent words get their own output class and input embedding, respectively.
_WORD_CLASSES, _WORD_INPUTS = 32, 1024
# The network represents all other words by a hash of their last two bytes.
_ENDING_CLASSES, _ENDINGS = 16, 512
_PADDING_ID = _WORD_INPUTS + _ENDINGS
_NETWORK_SHAPE = NetworkShape(
    inputs=_PADDING_ID + 1, classes=_WORD_CLASSES + _ENDING_CLASSES
)

_SCORING_BATCH = 2048
_COUNTING_BLOCK_BYTES = 4 << 20


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each epoch reads every document once, split across ``merges`` rounds.

    In each round, tasks train on their partition from the same initial weights, and the results are
    averaged, weighted by word count (federated averaging: McMahan et al., 2017).
    ``broadcast_words`` affects the query plan, not the scores.
    """

    epochs: int = 1
    merges: int = 3
    batch: int = 1024
    rate: float = 0.01
    seed: int = 0
    broadcast_words: int = 1 << 17


@dataclass(frozen=True)
class MaskedModel:
    """Masked language model. ``counts`` has one row per distinct training word; the rest is fixed-size."""

    counts: DataFrame
    lexicon: Broadcast
    weights: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> MaskedModel:
        """Count words and train on all documents. With no words, the class distribution is uniform.

        The weights depend slightly on how the documents are partitioned, as with any parallel
        gradient descent.
        """
        texts_df = documents.select("text")
        partial_counts_df = map_batches(
            texts_df, _count_words, "word long, ending int, count long"
        )
        counts_df = materialize(
            partial_counts_df.groupBy("word", "ending").agg(
                F.sum("count").alias("count")
            ),
            "words",
        )
        lexicon = texts_df.sparkSession.sparkContext.broadcast(
            _Vocabulary(counts_df, config.broadcast_words)
        )
        weights = WindowNetwork.untrained(
            _NETWORK_SHAPE, lexicon.value.class_counts, config.seed
        ).weights
        bucket = pmod(xxhash64("doc_id", "text"), lit(config.merges))
        for round_index in range(config.epochs * config.merges):
            round_df = documents.filter(bucket == round_index % config.merges).select(
                "text"
            )
            weights = _train_and_average(round_df, lexicon, weights, config)
        return cls(counts_df, lexicon, weights)

    def score(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity``.

        Tokens are words split on ASCII whitespace, with A-Z lowercased. An out-of-vocabulary word
        gets a count of one. A null or blank text has no tokens, a log-likelihood of 0 and a null
        perplexity. Rows are scored independently, so duplicate rows and null ids need no special
        handling. Other columns are dropped.
        """
        lexicon, weights = self.lexicon, self.weights

        def score_block(block: pa.RecordBatch) -> Columns:
            words = TokenizedTexts(get_utf8_texts(block), lower=True)
            network = WindowNetwork(_NETWORK_SHAPE, weights)
            contexts, classes, ranks = lexicon.value.examples(words)
            log_probs = lexicon.value.log_shares(classes, ranks)
            for start in range(0, len(words), _SCORING_BATCH):
                batch = slice(start, start + _SCORING_BATCH)
                log_probs[batch] += network.log_probabilities(
                    contexts[batch], classes[batch]
                )
            rare_positions = np.flatnonzero(ranks < 0)
            hashes = words.vocabulary_hashes[words.ids[rare_positions]].view(np.int64)
            rare_words = to_list_array(
                np.searchsorted(rare_positions, words.bounds), hashes
            )
            return [
                words.counts,
                np.bincount(words.text_of, log_probs, len(block)),
                rare_words,
            ]

        schema = "n_tokens long, known double, rare array<long>"
        partial_scores_df = map_text_blocks(
            documents.select("doc_id", "text"), score_block, schema, ["doc_id"]
        )
        # Materialize the row ids before anything references them, so task retries are safe.
        scored_df = materialize(
            partial_scores_df.withColumn("row", monotonically_increasing_id()), "scores"
        )
        rare_counts_df = salted_lookup_join(
            scored_df.select("row", explode("rare").alias("word")),
            self.counts.filter("count > 1"),
            "word",
        )
        tail_scores_df = rare_counts_df.groupBy("row").agg(
            F.sum(log("count")).alias("tail")
        )
        log_likelihood = col("known") + coalesce("tail", lit(0.0))
        perplexity = exp(-try_divide(log_likelihood, col("n_tokens")))
        return scored_df.join(tail_scores_df, "row", "left").select(
            "doc_id",
            "n_tokens",
            log_likelihood.alias("log_likelihood"),
            perplexity.alias("pseudo_perplexity"),
        )


class _Vocabulary:
    """Ranks and counts of the most frequent words, plus the total count of each class."""

    def __init__(self, counts_df: DataFrame, size: int):
        top_words = _get_most_frequent_words(counts_df, max(size, _WORD_INPUTS))
        hashes, suffixes, top_counts = (
            top_words[name].to_numpy() for name in ("word", "ending", "count")
        )
        hash_order = np.argsort(hashes)
        # The trailing sentinel entries handle words outside the broadcast vocabulary, which get rank -1.
        self._hashes = np.append(hashes[hash_order], np.iinfo(np.int64).max)
        self._ranks = np.append(hash_order, -1)
        self._log_counts = np.log(np.append(top_counts, 1))

        self.class_counts = np.zeros(_NETWORK_SHAPE.classes, np.int64)
        for suffix, count in counts_df.groupBy("ending").sum("count").collect():
            self.class_counts[_suffix_class(suffix)] += count
        for rank, (suffix, count) in enumerate(
            zip(suffixes[:_WORD_CLASSES], top_counts)
        ):
            self.class_counts[_suffix_class(suffix)] -= count
            self.class_counts[rank] = count

    def examples(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the context input ids, target class and frequency rank of every word."""
        hashes = words.vocabulary_hashes.view(np.int64)
        suffixes = _get_word_suffixes(words)
        slots = np.searchsorted(self._hashes, hashes)
        ranks = np.where(self._hashes[slots] == hashes, self._ranks[slots], -1)
        classes = np.where(
            (ranks >= 0) & (ranks < _WORD_CLASSES), ranks, _suffix_class(suffixes)
        )
        input_ids = np.where(
            (ranks >= 0) & (ranks < _WORD_INPUTS), ranks, _WORD_INPUTS + suffixes
        )

        radius = _NETWORK_SHAPE.reach
        positions = np.arange(len(words)) + radius * (words.text_of + 1)
        padded = np.full(len(words) + radius * len(words.bounds), _PADDING_ID, np.int16)
        padded[positions] = input_ids[words.ids]
        contexts = np.stack(
            [
                padded[positions + offset]
                for offset in range(-radius, radius + 1)
                if offset
            ],
            axis=1,
        )
        return contexts, classes[words.ids], ranks[words.ids]

    def log_shares(self, classes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return log P(word | class), using a count of one for words outside the broadcast vocabulary."""
        # Add one to each suffix class to reserve probability mass for an unseen word.
        class_totals = np.maximum(
            self.class_counts + (np.arange(_NETWORK_SHAPE.classes) >= _WORD_CLASSES), 1
        )
        return self._log_counts[ranks] - np.log(class_totals)[classes]


def _get_most_frequent_words(counts_df: DataFrame, size: int) -> pa.Table:
    """Return the top ``size`` words, prefiltered by a count histogram so not every task sends that many."""
    count_bucket = floor(16 * log2("count"))
    min_bucket = cumulative_words = 0
    for min_bucket, n_words in sorted(
        counts_df.groupBy(count_bucket).count().collect(), reverse=True
    ):
        if (cumulative_words := cumulative_words + n_words) >= size:
            break
    return (
        counts_df.filter(count_bucket >= min_bucket)
        .orderBy(desc("count"), "word")
        .limit(size)
        .toArrow()
    )


def _get_word_suffixes(words: TokenizedTexts) -> np.ndarray:
    """Return the suffix hash bucket of each distinct word."""
    return (
        combine_hashes(words.vocabulary_endings(), np.uint64(0)) % np.uint64(_ENDINGS)
    ).astype(np.int32)


def _suffix_class(suffix: np.ndarray | int) -> np.ndarray | int:
    return _WORD_CLASSES + suffix % _ENDING_CLASSES


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for block in iter_blocks(batches, _COUNTING_BLOCK_BYTES):
        words = TokenizedTexts(get_utf8_texts(block), lower=True)
        yield [
            words.vocabulary_hashes.view(np.int64),
            _get_word_suffixes(words),
            np.bincount(words.ids),
        ]


def _train_and_average(
    texts_df: DataFrame, lexicon: Broadcast, weights: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Train on each partition and average the weights in Spark, so the driver collects only one model."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        network = WindowNetwork(_NETWORK_SHAPE, weights)
        rng = np.random.default_rng(config.seed)
        n_words = 0
        optimizer = Adam(network, config.rate)
        for block in iter_blocks(batches):
            contexts, classes, _ = lexicon.value.examples(
                TokenizedTexts(get_utf8_texts(block), lower=True)
            )
            shuffled_indices = rng.permutation(len(classes))
            for start in range(0, len(shuffled_indices), config.batch):
                batch = shuffled_indices[start : start + config.batch]
                optimizer.step(contexts.take(batch, axis=0), classes[batch])
            n_words += len(shuffled_indices)
        if n_words:
            yield [
                np.arange(len(weights)),
                network.weights.astype(np.float64) * n_words,
                np.full(len(weights), n_words),
            ]

    grouped = map_batches(
        texts_df, train_partition, "index int, weighted double, words long"
    ).groupBy("index")
    means = grouped.agg((F.sum("weighted") / F.sum("words")).alias("mean")).toArrow()
    averaged_weights = weights.copy()
    averaged_weights[means["index"].to_numpy()] = means["mean"].to_numpy()
    return averaged_weights
