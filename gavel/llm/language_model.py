"""Language model scoring: the marginal probability of a text under a subword lattice, and a word-unigram baseline.

Pieces and their scores are loaded from an existing SentencePiece file. The vocabulary is fixed, but its scores can be
adapted to the corpus by expectation-maximization (EM). Pieces never cross word boundaries, so a text's probability is
the product of its word likelihoods and the end-of-text probability, and training runs entirely on the word count table.

Words are split on ASCII whitespace, with A-Z lowercased.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from sentencepiece import SentencePieceProcessor

from gavel.llm.arrays import lengths_to_offsets, row_sums
from gavel.llm.lattice import PieceModel
from gavel.llm.words import Words, map_text_slices, iter_text_slices, to_valid_utf8
from gavel.session import materialize_as_parquet

SMOOTHING = 0.5
MAX_COMMON_BYTES = 16 * 1024 * 1024

_BYTES_PER_ENTRY = 20
_COUNTING_BYTES = 8 * 1024 * 1024
_PARTIAL_SCORE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_common", pa.int64()),
        ("common_logs", pa.float64()),
        ("score", pa.float64()),
        ("rare_words", pa.list_(pa.string())),
    ]
)


def load_piece_model(path: str) -> PieceModel:
    """Load the pieces of a SentencePiece file, weighted by their scores.

    Unigram model scores are log probabilities. BPE model scores are integers that only rank the pieces, so their
    weights are derived from Zipf's law.
    """
    processor = SentencePieceProcessor(model_file=path)
    piece_ids = range(processor.get_piece_size())
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    scores = {
        i: processor.get_score(i)
        for i in piece_ids
        if not any(is_special(i) for is_special in special_checks)
    }
    scores_are_ranks = all(score.is_integer() for score in scores.values())
    weights = Counter()
    for rank, i in enumerate(sorted(scores, key=scores.get, reverse=True), 1):
        piece_bytes = (
            processor.id_to_piece(i).replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()
        )
        if b" " not in piece_bytes[1:]:
            weights[piece_bytes] += (
                1 / rank if scores_are_ranks else math.exp(scores[i])
            )
    return PieceModel.of(weights)


@dataclass(frozen=True)
class LanguageModel:
    """A piece model, its training ``word_counts`` (word, n), and precomputed scores for the ``common`` words."""

    pieces: PieceModel
    word_counts: DataFrame
    common: pa.Table
    n_texts: int
    n_words: int
    n_distinct_words: int

    @property
    def n_tokens(self) -> int:
        """Number of training tokens: all words plus one end-of-text token per text."""
        return self.n_words + self.n_texts

    @property
    def n_distinct_tokens(self) -> int:
        """Number of distinct training tokens."""
        return self.n_distinct_words + (self.n_texts > 0)


def train(
    docs: DataFrame,
    piece_model: PieceModel,
    rounds: int = 2,
    prior_count: float = 10_000,
    text_column: str = "text",
) -> LanguageModel:
    """Count the words in ``docs`` and adapt ``piece_model`` with ``rounds`` EM iterations (0 keeps its scores).

    The initial scores act as a prior worth ``prior_count`` pseudocounts, so no piece drops to zero probability and an
    empty corpus changes nothing. Duplicate rows are each counted, and null text is treated as empty.
    """
    texts_df = docs.select(to_valid_utf8(col(text_column)).alias("text"))
    counts_df = (
        texts_df.mapInArrow(_count_words, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n"))
    )
    word_counts = materialize_as_parquet(counts_df)
    n_texts = docs.count()
    frequency_bucket = floor(4 * log2("n"))
    n_bytes = F.sum(octet_length("word") + _BYTES_PER_ENTRY)
    bucket_stats = (
        word_counts.groupBy(frequency_bucket)
        .agg(count("*"), F.sum("n"), n_bytes)
        .collect()
    )
    min_bucket = 2**31
    remaining_bytes = MAX_COMMON_BYTES
    for bucket, *_, bucket_bytes in sorted(bucket_stats, reverse=True):
        remaining_bytes -= bucket_bytes
        min_bucket = bucket if remaining_bytes >= 0 else min_bucket
    adapted_model = piece_model
    for _ in range(rounds):
        adapted_model = piece_model.reestimated(
            _compute_expected_counts(word_counts, adapted_model, n_texts), prior_count
        )
    log_likelihood = map_text_slices(
        lambda words: pa.array(adapted_model.log_likelihoods(words)),
        col("word"),
        pa.float64(),
    )
    common_words = (
        word_counts.filter(frequency_bucket >= min_bucket)
        .withColumn("log_likelihood", log_likelihood)
        .toArrow()
        .combine_chunks()
    )
    n_distinct_words, n_words = (
        sum(row[column] for row in bucket_stats) for column in (1, 2)
    )
    return LanguageModel(
        adapted_model, word_counts, common_words, n_texts, n_words, n_distinct_words
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in iter_text_slices(batch["text"], _COUNTING_BYTES):
            words = Words.between_spaces(text_slice)
            yield pa.record_batch(
                {"word": words.vocabulary, "n": np.bincount(words.codes)}
            )


def _compute_expected_counts(
    word_counts: DataFrame, piece_model: PieceModel, n_texts: int
) -> np.ndarray:
    """Compute each piece's expected count in the corpus (E-step), collecting one value per piece to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_counts = np.zeros(len(piece_model.log_probabilities))
        for batch in batches:
            partition_counts += piece_model.expected_uses(
                batch["word"], batch["n"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(partition_counts),
                "uses": partition_counts[partition_counts > 0],
            }
        )

    totals = (
        word_counts.mapInArrow(count_partition, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    expected_counts = np.zeros(len(piece_model.log_probabilities))
    expected_counts[totals[0].to_numpy()], expected_counts[0] = (
        totals[1].to_numpy(),
        n_texts,
    )
    return expected_counts


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``log_perplexity``.

    Tokens are the words plus an end-of-text token, so null or empty text has one. Known tokens are those seen in
    training. Both scores are log10 probabilities: ``score`` comes from the lattice and determines the per-token
    ``log_perplexity``, and ``base_score`` comes from word counts with additive smoothing.

    Common words use a map-side lookup. Only rare words are shuffled and joined to their counts.
    """
    piece_model = model.pieces
    common_words = model.common

    def compute_partial_scores(texts: pa.Array) -> pa.Array:
        words = Words.between_spaces(texts)
        common_indices = pc.index_in(words.vocabulary, common_words["word"])
        counts = common_words["n"].take(common_indices).fill_null(0).to_numpy()
        log_likelihoods = (
            common_words["log_likelihood"].take(common_indices).to_numpy().copy()
        )
        log_likelihoods[counts == 0] = piece_model.log_likelihoods(
            words.vocabulary.filter(common_indices.is_null())
        )
        log_counts = np.log10(counts / SMOOTHING + 1)
        lattice_scores = (
            row_sums(log_likelihoods[words.codes], words.offsets) + piece_model.log_end
        )
        is_rare = (counts == 0)[words.codes]
        rare_offsets = lengths_to_offsets(is_rare)[words.offsets]
        rare_words = pa.ListArray.from_arrays(
            rare_offsets.astype(np.int32), words.vocabulary.take(words.codes[is_rare])
        )
        sums = (
            words.lengths - np.diff(rare_offsets),
            row_sums(log_counts[words.codes], words.offsets),
            lattice_scores / math.log(10),
        )
        return pa.StructArray.from_arrays(
            [words.lengths, *sums, rare_words], _PARTIAL_SCORE.names
        )

    scores = map_text_slices(compute_partial_scores, col(text_column), _PARTIAL_SCORE)
    scored_df = docs.select(col(id_column).alias("id"), scores.alias("scores"))
    partial_scores_df = materialize_as_parquet(
        scored_df.select(monotonically_increasing_id().alias("row"), "id", "scores.*")
    )
    rare_words_df = partial_scores_df.select(
        "row", explode("rare_words").alias("word")
    ).join(model.word_counts, "word")
    rare_log_sum = F.sum(log10(col("n") / SMOOTHING + 1))
    rare_totals_df = rare_words_df.groupBy("row").agg(
        count("*").alias("n_rare"), rare_log_sum.alias("rare_logs")
    )
    log_unseen = math.log10(
        SMOOTHING / (model.n_tokens + SMOOTHING * (model.n_distinct_tokens + 1))
    )
    log_end_count = math.log10(model.n_texts / SMOOTHING + 1)
    n_tokens = col("n_words") + 1
    return partial_scores_df.join(rare_totals_df, "row", "left").select(
        col("id").alias(id_column),
        n_tokens.alias("n_tokens"),
        (col("n_common") + zeroifnull("n_rare") + int(model.n_texts > 0)).alias(
            "n_known"
        ),
        (
            col("common_logs")
            + zeroifnull("rare_logs")
            + log_end_count
            + n_tokens * log_unseen
        ).alias("base_score"),
        "score",
        (-col("score") / n_tokens).alias("log_perplexity"),
    )
