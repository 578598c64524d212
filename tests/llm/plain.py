"""Brute-force reference implementations of the corpus operators in pure Python."""

import math
import re
import string
import zlib
from collections import Counter, defaultdict

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SECRETS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]+", 0, 32),
}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text):
    return words((text or "").translate(_LOWER))


def held_out(key, n_folds):
    return zlib.crc32(str(key).encode()) % n_folds == 1


def shingles(text, n):
    tokens = lower_words(text)
    return (
        {tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n, 0) + 1)}
        if tokens
        else set()
    )


def duplicate_groups(docs, n, threshold_percent=80):
    """Cluster (id, text) pairs by the Jaccard similarity of their shingles. Ids must be unique.

    Return (id, shingle count, smallest id in the cluster, keep flag) for each document.
    """
    shingles_by_id = {key: shingles(text, n) for key, text in docs}
    inverted_index = defaultdict(list)
    parents = {}

    def find_root(key):
        return key if parents.setdefault(key, key) == key else find_root(parents[key])

    for key, shingle_set in shingles_by_id.items():
        for other, overlap in Counter(
            other for shingle in shingle_set for other in inverted_index[shingle]
        ).items():
            if 100 * overlap >= threshold_percent * (
                len(shingle_set) + len(shingles_by_id[other]) - overlap
            ):
                min_root, max_root = sorted([find_root(key), find_root(other)])
                parents[max_root] = min_root
        for shingle in shingle_set:
            inverted_index[shingle].append(key)
    return [
        (key, len(shingle_set), find_root(key), find_root(key) == key)
        for key, shingle_set in shingles_by_id.items()
    ]


def edit_distance_to_passage(pattern, text):
    column = list(range(len(pattern) + 1))
    min_distance = column[-1]
    for word in text:
        prev_column, column = column, [0]
        for i, pattern_word in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (word != pattern_word),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        min_distance = min(min_distance, column[-1])
    return min_distance


def secret_spans(text):
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, group, min_length)) in enumerate(
            _SECRETS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def quality_counts(text):
    """Return counts of (words, word characters, symbols, duplicate lines, words in repeated 8-grams)."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def word_scores(training_texts, texts):
    """Score ``texts`` with a smoothed unigram model.

    Return (token count, known token count, training token count, log10 probability) for each text.
    """
    counts = Counter(
        token for text in training_texts for token in [*lower_words(text), None]
    )
    total = counts.total()
    normalizer = total + 0.5 * (len(counts) + 1)
    token_freqs = (
        [counts[token] for token in [*lower_words(text), None]] for text in texts
    )
    return [
        (
            len(freqs),
            sum(map(bool, freqs)),
            total,
            sum(math.log10((c + 0.5) / normalizer) for c in freqs),
        )
        for freqs in token_freqs
    ]


def segmentations(word, pieces):
    if not word:
        return [[]]
    prefixes = [
        word[:length] for length in range(1, len(word) + 1) if word[:length] in pieces
    ]
    return [
        [prefix, *rest]
        for prefix in prefixes
        for rest in segmentations(word[len(prefix) :], pieces)
    ]


def mix_targets(sizes, weights, scale, max_epochs):
    """Compute each source's target size, iteratively redistributing any excess over its epoch cap."""
    targets, budget = {}, scale * sum(sizes.values())
    while True:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
        rate = (budget - sum(targets.values())) / (sum(uncapped.values()) or 1)
        capped = {
            name: max_epochs * sizes[name]
            for name in uncapped
            if uncapped[name] * rate > max_epochs * sizes[name]
        }
        if not capped:
            return targets | {
                source: weight * rate for source, weight in uncapped.items()
            }
        targets |= capped


def match_url_rule(url, rules):
    """Return (host, path, rule name, verdict) using the longest matching rule, if any."""
    _, separator, rest = (url or "").partition("://")
    host, path = (
        re.match(r"([^/?#]*)([^?#]*)", rest).groups() if separator else ("", "")
    )
    host = host.translate(_LOWER)
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict),
        default=None,
    )
    return (
        host,
        path,
        best_rule and best_rule.host + best_rule.path,
        best_rule and best_rule.verdict,
    )
