"""Toxicity: a softmax over averaged subword embeddings (Joulin et al., 2017; Bojanowski et al., 2017).

A word is the mean of the vectors of its character n-grams, and a text the mean of its words. A misspelling that no
training text holds still shares most of its n-grams, and so most of its vector, with the word it disguises.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from gavel.llm.arrays import hash_char_ngrams, offsets_to_row_indices
from gavel.llm.tables import limit_per_label, collect_training_sample
from gavel.llm.words import Words, map_text_slices, iter_text_slices

THRESHOLD = 0.7
NGRAM_SIZES = range(3, 7)
NUM_BUCKETS = 2**22
EMBEDDING_DIM = 8

_EPOCHS = 200
_MOMENTUM = 0.9
_LEARNING_RATES = {"embeddings": 5.0, "output": 0.5, "bias": 0.2}
_MIN_STANDARD_ERRORS = 2.0
_MIN_LOG_RATIO = 0.5
_LABEL_SMOOTHING = 0.02


@dataclass(frozen=True)
class _Bags:
    """A slice of texts as two sparse averaging matrices: from n-grams to words, and from words to texts."""

    n_texts: int
    n_words: int
    gram: np.ndarray
    gram_word: np.ndarray
    gram_share: np.ndarray
    word: np.ndarray
    word_text: np.ndarray
    word_share: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Bags":
        words = Words.normalized(texts)
        n_words = len(words.vocabulary)
        gram_word, gram = hash_char_ngrams(words.vocabulary, NGRAM_SIZES, NUM_BUCKETS)
        gram_share = (
            1 / np.bincount(gram_word, minlength=n_words).astype(np.float32)[gram_word]
        )
        pairs, counts = np.unique(
            offsets_to_row_indices(words.offsets) * n_words + words.codes,
            return_counts=True,
        )
        word_text, word = np.divmod(pairs, max(n_words, 1))
        return cls(
            len(texts),
            n_words,
            gram,
            gram_word,
            gram_share,
            word,
            word_text,
            counts / words.lengths[word_text],
        )

    def narrowed_to(self, buckets: np.ndarray) -> "_Bags":
        """Number the n-grams by their place in the sorted ``buckets``, leaving out those whose vector is zero."""
        listed = np.zeros(NUM_BUCKETS, bool)
        listed[buckets] = True
        grams = listed[self.gram]
        words = (
            np.bincount(self.gram_word[grams], minlength=self.n_words)[self.word] > 0
        )
        of_grams = (
            np.searchsorted(buckets, self.gram[grams]),
            self.gram_word[grams],
            self.gram_share[grams],
        )
        of_words = self.word[words], self.word_text[words], self.word_share[words]
        return _Bags(self.n_texts, self.n_words, *of_grams, *of_words)

    def average(self, per_gram: np.ndarray) -> np.ndarray:
        per_word = np.bincount(
            self.gram_word, per_gram[self.gram] * self.gram_share, self.n_words
        )
        return np.bincount(
            self.word_text, per_word[self.word] * self.word_share, self.n_texts
        )

    def distribute(self, per_text: np.ndarray, n_grams: int) -> np.ndarray:
        """The transpose of :meth:`average`, which carries gradients back to the n-grams."""
        per_word = np.bincount(
            self.word, per_text[self.word_text] * self.word_share, self.n_words
        )
        return np.bincount(
            self.gram, per_word[self.gram_word] * self.gram_share, n_grams
        )

    def add_occurrences(self, counts: np.ndarray, chosen: np.ndarray) -> None:
        """Count each n-gram once for every distinct word that holds it in each ``chosen`` text."""
        per_word = np.bincount(
            self.word[chosen[self.word_text]], minlength=self.n_words
        ).astype(counts.dtype)
        np.add.at(counts, self.gram, per_word[self.gram_word])


@dataclass(frozen=True)
class ToxicityModel:
    """One row of ``embeddings`` for each of the sorted n-gram ``buckets``; all other n-grams have the zero vector."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """How likely each text is toxic. One without words gets the probability that the bias alone gives."""
        return self._softmax([_Bags.of(texts).narrowed_to(self.buckets)])

    def score(self, text: Column) -> Column:
        """:meth:`probabilities` as a column."""
        return map_text_slices(
            lambda texts: pa.array(self.probabilities(texts)), text, pa.float64()
        )

    def _softmax(self, bags: list[_Bags]) -> np.ndarray:
        # Averaging and the output layer are both linear, so each vector is projected first and averaged as one number.
        leaning = self.embeddings @ (self.output[:, 1] - self.output[:, 0])
        margins = (
            np.concatenate([part.average(leaning) for part in bags])
            + self.bias[1]
            - self.bias[0]
        )
        return np.exp(-np.logaddexp(0, -margins))


def fit(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Train the embeddings and the softmax jointly, by gradient descent on the cross-entropy of balanced classes.

    A few words in a hundred make a text toxic, and the rest would be learnt by heart. So the step size of an n-gram
    follows the evidence that it favours one label, and one without evidence keeps the zero vector.
    """
    parts = list(iter_text_slices(texts))
    cuts = np.cumsum([len(part) for part in parts])[:-1]
    buckets, evidence = _select_features(parts, np.split(labels, cuts))
    output = np.random.default_rng(seed).normal(size=(EMBEDDING_DIM, 2))
    model = ToxicityModel(
        buckets, np.zeros((len(buckets), EMBEDDING_DIM)), output, np.zeros(2)
    )
    if len(set(labels)) < 2:
        return model
    bags = [_Bags.of(part).narrowed_to(buckets) for part in parts]
    targets = np.maximum(labels, _LABEL_SMOOTHING)
    weights = 1 / np.bincount(labels)[labels]
    velocity = dict.fromkeys(_LEARNING_RATES, 0.0)
    scale = dict.fromkeys(_LEARNING_RATES, 1e-30)
    for epoch in range(_EPOCHS):
        errors = (model._softmax(bags) - targets) * weights
        per_gram = sum(
            part.distribute(own, len(buckets))
            for part, own in zip(bags, np.split(errors, cuts))
        )
        per_class = np.outer(per_gram, [-1, 1])
        gradients = {
            "embeddings": evidence[:, None] ** 2 * (per_class @ model.output.T),
            "output": model.embeddings.T @ per_class,
            "bias": errors.sum() * np.array([-1, 1]),
        }
        for name, gradient in gradients.items():
            velocity[name] = _MOMENTUM * velocity[name] + (1 - _MOMENTUM) * gradient
            scale[name] = max(
                _MOMENTUM * scale[name], np.sqrt(np.square(gradient).sum())
            )
            getattr(model, name)[:] -= (
                _LEARNING_RATES[name]
                * (1 - epoch / _EPOCHS)
                * velocity[name]
                / scale[name]
            )
    return model


def _select_features(
    parts: list[pa.Array], labels: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """The buckets whose frequency differs between the labels beyond chance, and a lower bound on the log ratio."""
    counts = np.zeros((2, NUM_BUCKETS), np.int32)
    for part, own in zip(parts, labels):
        bags = _Bags.of(part)
        for label in (0, 1):
            bags.add_occurrences(counts[label], own == label)
    seen = np.flatnonzero(counts[0] + counts[1] > 1)
    shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    rates = counts[:, seen] / shares + 1
    both = counts[:, seen].sum(axis=0)
    surprise = np.abs(counts[1, seen] - both * shares[1]) / np.sqrt(
        both * shares.prod() + 1
    )
    evidence = np.abs(np.log(rates[1] / rates[0])) * (
        1 - _MIN_STANDARD_ERRORS / np.maximum(surprise, 1e-9)
    )
    return seen[evidence > _MIN_LOG_RATIO], evidence[evidence > _MIN_LOG_RATIO]


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    max_rows: int = 8_000,
    max_bytes: int = 24 * 1024 * 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_rows`` labelled documents and ``max_bytes`` of whole texts.

    Null ids, null labels and labels without a document teach nothing, and a repeated text counts once per label.
    Unless both labels occur, every text scores 0.5.
    """
    marks = labels.select(
        col(id_column).alias("id"), col(label_column).cast("int").alias("label")
    ).distinct()
    present = marks.join(
        docs.select(col(id_column).alias("id")).distinct(), "id", "semi"
    )
    chosen = limit_per_label(present, xxhash64("id"), max_rows // 2)
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    model = fit(
        *collect_training_sample(
            texts.join(broadcast(chosen), "id"), max_rows, max_bytes
        )
    )
    pa.default_memory_pool().release_unused()
    return model


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per row: its id, the ``score`` of its whole text from 0 to 1, and whether that makes it ``toxic``.

    Null and empty texts get the score of a text without telling words. Nothing is shuffled.
    """
    scored = docs.select(id_column, model.score(col(text_column)).alias("score"))
    return scored.withColumn("toxic", col("score") >= threshold)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    text_column: str = "text",
) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    return docs.filter(model.score(col(text_column)) < threshold)
