"""URL filtering with host and path rules, falling back to logistic regression when no rule matches."""

import csv
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, when

from gavel.functions.sql import literal
from gavel.llm.arrays import hash_char_ngrams
from gavel.llm.expressions import ascii_lower
from gavel.llm.tables import collect_training_sample
from gavel.llm.words import map_text_slices

ALLOW, BLOCK = "allow", "block"
NGRAM_SIZES = range(3, 6)
NUM_BUCKETS = 2**17

_HOST_AND_PATH = literal(r"://([^/?#]*)([^?#]*)")
_COMMON_HOSTS = (("", "com"), ("www.", "org"), ("m.", "net"), ("blog.", "com"))
_COMMON_PATHS = ("/", "/en/index.html", "/de/", "/fr/", "/es/")
_EPOCHS = 400
_MOMENTUM = 0.95
_LEARNING_RATE = 2.0


@dataclass(frozen=True)
class UrlRule:
    """A rule that applies ``verdict`` to a host and all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def extract_host(url: str) -> str:
    """Build SQL for the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return ascii_lower(f"regexp_extract(coalesce({url}, ''), {_HOST_AND_PATH}, 1)")


def extract_path(url: str) -> str:
    """Build SQL for the path, from the end of the host up to ``?`` or ``#``; empty if absent."""
    return f"regexp_extract(coalesce({url}, ''), {_HOST_AND_PATH}, 2)"


def _extract_features(addresses: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sparse feature matrix as (rows, buckets, values). Host and path are bucketed and normalized separately."""
    rows, buckets, values = [], [], []
    parts = pc.extract_regex(
        pc.ascii_lower(addresses), r"(?s)^(?P<host>[^/]*)(?P<path>.*)$"
    ).flatten()
    for part_index, part in enumerate(parts):
        row_indices, hashes = hash_char_ngrams(part, NGRAM_SIZES, NUM_BUCKETS)
        rows.append(row_indices)
        buckets.append(hashes + part_index * NUM_BUCKETS)
        values.append(1 / np.sqrt(np.bincount(row_indices)[row_indices]))
    return np.concatenate(rows), np.concatenate(buckets), np.concatenate(values)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression over the hashed character n-grams of an address (host followed by path)."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, addresses: pa.Array, labels: np.ndarray, penalty: float = 1e-4
    ) -> "UrlModel":
        """Minimize the mean log loss with an L2 ``penalty``, by gradient descent with momentum."""
        rows, buckets, values = _extract_features(addresses)
        active_buckets, columns = np.unique(buckets, return_inverse=True)
        parameters = np.zeros(len(active_buckets) + 1)
        velocity = 0.0
        for _ in range(_EPOCHS):
            margins = (
                np.bincount(rows, parameters[columns] * values, len(labels))
                + parameters[-1]
            )
            errors = (_sigmoid(margins) - labels) / max(len(labels), 1)
            gradient = (
                np.bincount(columns, errors[rows] * values, len(active_buckets))
                + penalty * parameters[:-1]
            )
            velocity = _MOMENTUM * velocity + np.append(gradient, errors.sum())
            parameters -= _LEARNING_RATE * velocity
        weights = np.zeros(2 * NUM_BUCKETS)
        weights[active_buckets] = parameters[:-1]
        return cls(weights, parameters[-1])

    def probabilities(self, addresses: pa.Array) -> np.ndarray:
        """Return the probability that each address should be blocked."""
        rows, buckets, values = _extract_features(addresses)
        return _sigmoid(
            np.bincount(rows, self.weights[buckets] * values, len(addresses))
            + self.bias
        )

    def score(self, address: Column) -> Column:
        """Apply :meth:`probabilities` to a Spark column."""
        return map_text_slices(
            lambda addresses: pa.array(self.probabilities(addresses)),
            address,
            pa.float64(),
        )


def create_seed_labels(spark: SparkSession) -> DataFrame:
    """Create a small synthetic training set (url, blocked) on reserved domains, for users without their own labels.

    Blocked categories are gambling, pharma spam, adult content, advertising, piracy and fraud. Every site uses the same
    common subdomains, TLDs and paths, so those carry no signal. Each site also appears as a directory on a shared host.
    """
    csv_text = (
        resources.files("gavel.llm")
        .joinpath("data/labelled_urls.csv")
        .read_text(encoding="utf-8")
    )
    rows = []
    for entry, (prefix, tld) in product(
        csv.DictReader(csv_text.splitlines()), _COMMON_HOSTS
    ):
        site, is_blocked = entry["site"], entry["blocked"] == "1"
        site_addresses = [
            f"{site}.example.{tld}{path}" for path in (entry["path"], *_COMMON_PATHS)
        ]
        hosted_addresses = [
            f"example.{tld}{folder}{site}{entry['path']}" for folder in ("/", "/en/")
        ]
        rows += [
            {"url": f"https://{prefix}{address}", "blocked": is_blocked}
            for address in site_addresses + hosted_addresses
        ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def train(
    labelled_urls: DataFrame, max_rows: int = 20_000, max_bytes: int = 1024 * 1024
) -> UrlModel:
    """Fit a model on at most ``max_rows`` and ``max_bytes`` of ``labelled_urls`` (url, blocked).

    Rows without a host or label are ignored, and duplicates are dropped. With no usable rows, every URL scores 0.5.
    """
    host = extract_host("url")
    path = extract_path("url")
    examples = labelled_urls.filter(f"{host} != ''").selectExpr(
        f"concat({host}, {path}) AS text", "int(blocked) AS label"
    )
    return UrlModel.fit(*collect_training_sample(examples, max_rows, max_bytes))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> str:
    """Build SQL for the (size, verdict, name) of the longest rule matching ``path`` and a domain suffix of ``host``."""
    if not rules:
        return "CAST(NULL AS struct<verdict: string, name: string>)"
    rules_by_host = defaultdict(list)
    for rule in rules:
        name = rule.host + rule.path
        fields = f"{len(name)} AS size, {literal(rule.verdict)} AS verdict, {literal(name)} AS name"
        rules_by_host[rule.host.lower()].append(
            f"struct({fields}, {literal(rule.path)} AS prefix)"
        )
    lookup = f"map({', '.join(f'{literal(host)}, array({", ".join(structs)})' for host, structs in rules_by_host.items())})"
    depth = max(host.count(".") for host in rules_by_host) + 1
    suffix_rules = f"transform(sequence(1, {depth}), n -> try_element_at({lookup}, substring_index(host, '.', -n)))"
    return f"array_max(filter(flatten(array_compact({suffix_rules})), r -> startswith(path, r.prefix)))"


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, matched ``rule``, ``verdict`` and the model's ``block_score``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, URLs scoring above
    ``threshold`` are blocked. Null URLs and those without ``://`` get an empty host and path and fall back to the model.
    Rules are inlined in the query plan, so they are best kept to a small, curated list. Requires no shuffle.
    """
    url = f"`{url_column}`"
    parsed = pages.selectExpr(
        f"`{id_column}`", f"{extract_host(url)} AS host", f"{extract_path(url)} AS path"
    )
    score = model.score(concat("host", "path")).alias("block_score")
    scored = parsed.select(
        "*", expr(_longest_matching_rule(rules)).alias("best"), score
    )
    verdict = coalesce(
        "best.verdict", when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    )
    return scored.select(
        *parsed.columns,
        col("best.name").alias("rule"),
        verdict.alias("verdict"),
        "block_score",
    )
