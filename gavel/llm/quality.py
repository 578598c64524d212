"""Quality scoring by weak supervision, using only DataFrame functions (Dawid and Skene, 1979; Ratner et al., 2016).

Each rule votes good, votes bad, or abstains. Expectation-maximisation estimates each rule's per-class accuracy from the
votes alone, and texts are kept based on their posterior probability of being good. Unlike a filter that requires all
rules to pass, this prevents a single unreliable rule from rejecting a text.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, exp, inline, lit, when

from gavel.functions.sql import literal
from gavel.llm.expressions import WORD_PATTERN, let, split_words
from gavel.session import materialize_as_parquet

REPEAT_WINDOW = 8
GOOD, BAD, ABSTAIN = 1, -1, 0

_MAX_ITERATIONS = 500
_CONVERGENCE_TOLERANCE = 1e-9
# Prior rule accuracy per class, and the strength of that prior as a fraction of the corpus size.
_PRIOR_ACCURACY = {GOOD: 0.98, BAD: 0.4}
_PRIOR_FRACTION = 0.005
_PRIOR_TEXTS = 10


@dataclass(frozen=True)
class QualityRule:
    """SQL predicates on :func:`compute_text_metrics` columns. ``bad`` takes precedence; abstains if neither holds."""

    name: str
    bad: str
    good: str


RULES = (
    QualityRule("length", "n_words < 20", "n_words >= 50"),
    QualityRule(
        "word_length",
        "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
        "n_words > 0",
    ),
    QualityRule("symbols", "n_symbols > 0.1 * n_words", "n_symbols < 0.03 * n_words"),
    QualityRule(
        "letters", "n_letters < 0.8 * word_chars", "n_letters > 0.9 * word_chars"
    ),
    QualityRule(
        "punctuation", "n_punctuation > 0.5 * n_words", "n_punctuation < 0.35 * n_words"
    ),
    QualityRule(
        "capitals", "n_capitals > 0.5 * n_letters", "n_capitals < 0.2 * n_letters"
    ),
    QualityRule(
        "repeated_lines",
        "n_dup_lines > 0.3 * n_lines",
        "n_lines >= 3 AND n_dup_lines < 0.1 * n_lines",
    ),
    QualityRule(
        "repeated_passages",
        "n_repeat_words > 0.3 * n_words",
        "n_words >= 20 AND n_repeat_words < 0.1 * n_words",
    ),
    QualityRule(
        "stutter",
        "n_stutters > 0.2 * n_words",
        "n_words >= 20 AND n_stutters < 0.1 * n_words",
    ),
    QualityRule(
        "vocabulary",
        "n_distinct < pow(n_words, 0.7)",
        "n_words >= 20 AND n_distinct > pow(n_words, 0.8)",
    ),
)


def _count_repeated_words(tokens: str) -> str:
    """Build SQL that counts the ``tokens`` covered by duplicate n-grams. Texts without any skip the sort."""
    n = REPEAT_WINDOW
    is_duplicate = (
        "w.passage IN (get(ordered, i - 1).passage, get(ordered, i + 1).passage)"
    )
    n_covered = let(
        f"aggregate(transform(starts, (s, i) -> least(get(starts, i + 1) - s, {n})), 0, (so_far, x) -> so_far + x)",
        ordered="sort_array(transform(windows, (w, i) -> named_struct('passage', w, 'start', i)))",
        starts=f"sort_array(filter(ordered, (w, i) -> {is_duplicate}).start)",
    )
    ngrams = f"transform(sequence(1, size({tokens}) - {n - 1}), i -> array_join(slice({tokens}, i, {n}), ' '))"
    n_repeated = let(
        f"if(size(array_distinct(windows)) = size(windows), 0, {n_covered})",
        windows=ngrams,
    )
    return f"if(size({tokens}) > {n}, {n_repeated}, 0)"


def compute_text_metrics(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each row's id and the metrics used by the quality rules. All metrics are 0 for a null or empty text.

    Words are split on ASCII whitespace, and blank lines are ignored. ``n_dup_lines`` counts lines that duplicate an
    earlier line, ``n_repeat_words`` counts words in an 8-gram that occurs more than once, and ``n_stutters`` counts
    words that repeat the previous word.
    """

    def count_chars(char_class: str, text_expr: str) -> str:
        return (
            f"length(regexp_replace({text_expr}, {literal(f'[^{char_class}]+')}, ''))"
        )

    metrics = {
        "n_words": "size(tokens)",
        "word_chars": "length(array_join(tokens, ''))",
        "n_symbols": count_chars("#*$%&|<>", "not_lower"),
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": _count_repeated_words("tokens"),
        "n_lines": "size(lines)",
        "n_distinct": "size(array_distinct(tokens))",
        "n_stutters": "size(filter(tokens, (token, i) -> token = get(tokens, i - 1)))",
        "n_letters": "length(whole) - length(not_lower) + "
        + count_chars(r"\p{L}\p{M}", "not_lower"),
        "n_capitals": count_chars(r"\p{Lu}", "not_lower"),
        "n_punctuation": count_chars(r"\p{Punct}", "not_lower"),
    }
    metrics_expr = let(
        f"array(named_struct({', '.join(f'{literal(name)}, bigint({expr})' for name, expr in metrics.items())}))",
        whole=f"coalesce(`{text_column}`, '')",
        not_lower="regexp_replace(whole, '[a-z]+', '')",
        tokens=split_words("whole"),
        lines=f"filter(split(whole, '\\n'), line -> line RLIKE {WORD_PATTERN})",
    )
    return docs.select(id_column, inline(F.expr(metrics_expr)))


@dataclass(frozen=True)
class LabelModel:
    """The class prior for good texts and each rule's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy: Mapping[int, Sequence[float]]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation, given the number of texts with each vote pattern.

        A weak prior prevents label switching and keeps the estimates defined for a corpus without bad texts.
        """
        model = cls(
            0.8, {label: [prior] * n_rules for label, prior in _PRIOR_ACCURACY.items()}
        )
        for _ in range(_MAX_ITERATIONS):
            previous = model
            model = model._improved(pattern_counts)
            if abs(model.good_share - previous.good_share) < _CONVERGENCE_TOLERANCE:
                break
        return model

    @property
    def prior_log_odds(self) -> float:
        """The prior log odds that a text is good."""
        return math.log(self.good_share / (1 - self.good_share))

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return the log-likelihood ratio that a rule's vote adds to the log odds."""
        good_accuracy = self.accuracy[GOOD][rule_index]
        bad_accuracy = self.accuracy[BAD][rule_index]
        return math.log(
            {
                GOOD: good_accuracy / (1 - bad_accuracy),
                BAD: (1 - good_accuracy) / bad_accuracy,
                ABSTAIN: 1,
            }[vote]
        )

    def posterior(self, votes: Sequence[int]) -> float:
        """Return the probability that a text is good, given its votes."""
        return 1 / (
            1
            + math.exp(
                -self.prior_log_odds - sum(map(self.evidence, range(len(votes)), votes))
            )
        )

    def _improved(self, pattern_counts: Mapping[tuple[int, ...], int]) -> "LabelModel":
        n_texts = sum(pattern_counts.values())
        pseudo_count = _PRIOR_TEXTS + _PRIOR_FRACTION * n_texts
        good_counts = {
            votes: count * self.posterior(votes)
            for votes, count in pattern_counts.items()
        }
        expected = {
            GOOD: good_counts,
            BAD: {
                votes: count - good_counts[votes]
                for votes, count in pattern_counts.items()
            },
        }

        def estimate_accuracy(label: int, rule_index: int) -> float:
            n_correct = sum(
                count
                for votes, count in expected[label].items()
                if votes[rule_index] == label
            )
            n_votes = sum(
                count
                for votes, count in expected[label].items()
                if votes[rule_index] != ABSTAIN
            )
            return (n_correct + pseudo_count * _PRIOR_ACCURACY[label]) / (
                n_votes + pseudo_count
            )

        rule_indices = range(len(self.accuracy[GOOD]))
        accuracies = {
            label: [estimate_accuracy(label, i) for i in rule_indices]
            for label in (GOOD, BAD)
        }
        return LabelModel((sum(good_counts.values()) + 1) / (n_texts + 2), accuracies)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    min_probability: float = 0.5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return :func:`compute_text_metrics` plus the failed rules (``objections``), ``quality`` posterior and ``kept``.

    The model is fitted on all rows, including duplicates. Only the vote pattern counts are collected to the driver, at
    most ``3 ** len(rules)`` rows. A null text is treated as empty.
    """
    vote_exprs = [
        f"CASE WHEN {rule.bad} THEN {BAD} WHEN {rule.good} THEN {GOOD} ELSE {ABSTAIN} END"
        for rule in rules
    ]
    with_votes = materialize_as_parquet(
        compute_text_metrics(docs, id_column, text_column)
    ).selectExpr("*", f"array({', '.join(vote_exprs)}) AS votes")
    pattern_counts = sorted(
        (tuple(pattern), count)
        for pattern, count in with_votes.groupBy("votes").count().collect()
    )
    model = LabelModel.fit(dict(pattern_counts), len(rules))
    log_odds = lit(model.prior_log_odds)
    failed_rules = []
    for rule_index, rule in enumerate(rules):
        vote = col("votes")[rule_index]
        log_odds += lit(
            [model.evidence(rule_index, value) for value in (BAD, ABSTAIN, GOOD)]
        )[vote - BAD]
        failed_rules.append(when(vote == BAD, rule.name))
    posterior = 1 / (1 + exp(-log_odds))
    scored = with_votes.withColumns(
        {"objections": array_compact(array(*failed_rules)), "quality": posterior}
    )
    return scored.withColumn("kept", col("quality") >= min_probability).drop("votes")
