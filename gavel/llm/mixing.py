"""Weighted source mixing by hash-based sampling, using only DataFrame functions and without sorting documents.

Each source is repeated for as many full epochs as fit in its target. The remainder is sampled from documents whose hash
is below a threshold. The threshold is found with histograms of size by hash bucket, where each pass refines only the
bucket that exhausts the budget. Samples are nested: a smaller mix is always a subset of a larger one with the same seed.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    expr,
    floor,
    isnull,
    lead,
    least,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from gavel.llm.expressions import split_words
from gavel.operators import ordering
from gavel.operators.skew import join_summary
from gavel.session import materialize_as_parquet

HASH_BITS = 60
BUCKET_BITS = 12

# Takes one row per ``source``, with its ``source_size``, and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]


def weight_by_name(weights: Mapping[str | None, float]) -> Weighting:
    """Look up weights by source name, defaulting to zero for unlisted sources."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def weight_by_temperature(temperature: float) -> Weighting:
    """Weight sources by ``source_size ** (1 / temperature)``: 1 keeps their proportions, higher values flatten them."""
    return lambda sources: sources.withColumn(
        "weight", F.pow("source_size", 1 / temperature)
    )


def weight_round_robin(*weights: float) -> Weighting:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = ordering.scan_in_order(
            sources, [], [asc_nulls_last("source")], place=ordering.row_number()
        )
        return ranked.withColumn(
            "weight", lit(list(map(float, weights)))[(col("place") - 1) % len(weights)]
        )

    return assign_weights


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus word count, allocated to sources by weight.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed to the others by weight. A null,
    zero or negative weight excludes a source.
    """

    weighting: Weighting
    scale: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's id, ``size`` in words, its source's ``source_size`` and ``target``, and number of ``copies``.

    A source deviates from its target by at most half the size of the document at its threshold. A null source is
    treated as a regular source, a null text has size 0, and sources without words are excluded. Rows with the same id
    and text have the same hash, so they are sampled together.
    """
    doc_sizes = _compute_doc_sizes(docs, config, id_column, text_column, source_column)
    plan = _with_copy_counts(doc_sizes, _compute_quotas(doc_sizes, config))
    return plan.select(
        col("id").alias(id_column), "size", "source_size", "target", "copies"
    )


def mix(
    docs: DataFrame,
    config: MixConfig,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Replicate rows according to :func:`plan_mix`, numbering the copies in ``epoch`` (overwritten if it exists)."""
    quotas = _compute_quotas(
        _compute_doc_sizes(docs, config, id_column, text_column, source_column), config
    )
    keyed = docs.select(
        struct("*").alias("row"),
        *_sampling_keys(config, id_column, text_column, source_column),
    )
    sampled = _with_copy_counts(keyed, quotas).filter("copies > 0")
    fields = [
        sampled["row"][name].alias(name)
        for name in docs.columns
        if name.lower() != "epoch"
    ]
    return sampled.select(*fields, expr("explode(sequence(1L, copies)) AS epoch"))


def _sampling_keys(
    config: MixConfig, id_column: str, text_column: str, source_column: str
) -> tuple[Column, Column]:
    sample_hash = xxhash64(lit(config.seed), id_column, text_column)
    source_key = xxhash64(source_column, isnull(source_column))
    return source_key.alias("source_key"), shiftrightunsigned(
        sample_hash, 64 - HASH_BITS
    ).alias("draw")


def _compute_doc_sizes(
    docs: DataFrame,
    config: MixConfig,
    id_column: str,
    text_column: str,
    source_column: str,
) -> DataFrame:
    size = expr(f"bigint(size({split_words(f'`{text_column}`')})) AS size")
    columns = col(id_column).alias("id"), col(source_column).alias("source")
    return materialize_as_parquet(
        docs.select(
            *columns,
            size,
            *_sampling_keys(config, id_column, text_column, source_column),
        )
    )


def _with_copy_counts(keyed: DataFrame, quotas: DataFrame) -> DataFrame:
    joined = join_summary(keyed, quotas, ["source_key"], "n_docs")
    return joined.withColumn("copies", expr("epochs + int(draw < threshold)"))


def _compute_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's size, target, number of full ``epochs`` and hash ``threshold`` for the partial epoch."""
    totals = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_docs")
    )
    weighted = config.weighting(materialize_as_parquet(totals)).selectExpr(
        "source_key",
        "source_size",
        "n_docs",
        "greatest(double(weight), 0D) AS weight",
        f"{config.max_epochs}D * source_size AS most",
    )
    sources = materialize_as_parquet(weighted)
    target = least(
        "most", col("weight") * _solve_words_per_weight(sources, config.scale)
    )
    epochs = zeroifnull(floor(try_divide(target, col("source_size"))))
    targets = sources.withColumns({"target": target, "epochs": epochs})
    budgets = targets.selectExpr(
        "source_key", "n_docs", "target - epochs * source_size AS budget"
    )
    quotas = targets.join(
        _compute_sampling_thresholds(doc_sizes, budgets, sources.count()), "source_key"
    )
    return materialize_as_parquet(
        quotas.select(
            "source_key", "n_docs", "source_size", "target", "epochs", "threshold"
        )
    )


def _solve_words_per_weight(sources: DataFrame, scale: float) -> float:
    """Solve for the words per unit of weight by water-filling, iterating until no more sources hit their cap."""
    words_per_weight = 0.0
    while True:
        is_capped = col("most") <= col("weight") * words_per_weight
        remaining_words, uncapped_weight = sources.agg(
            F.sum("source_size") * scale
            - F.sum(when(is_capped, col("most")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= words_per_weight:
            return words_per_weight
        words_per_weight = remaining_words / uncapped_weight


def _compute_sampling_thresholds(
    doc_sizes: DataFrame, budgets: DataFrame, n_sources: int
) -> DataFrame:
    """Find the hash threshold that brings each source's sampled word count closest to its ``budget``."""
    window = Window.partitionBy("source_key").orderBy("bucket")
    boundaries = budgets.withColumn("bucket", lit(0).cast("long"))
    thresholds = []
    for bits_left in range(HASH_BITS, 0, -BUCKET_BITS):
        bucketed = doc_sizes.select(
            "source_key", shiftright("draw", bits_left).alias("bucket"), "draw", "size"
        )
        boundary_docs = join_summary(
            bucketed, boundaries, ["source_key", "bucket"], "n_docs", n_keys=n_sources
        )
        sub_bucket = shiftright("draw", bits_left - BUCKET_BITS).alias("bucket")
        histogram = boundary_docs.groupBy("source_key", "budget", sub_bucket).agg(
            expr("sum(size) AS size"),
            expr("count(*) AS n_docs"),
            expr("min(draw) AS draw"),
            expr("min(draw) = max(draw) AS is_single"),
        )
        cumulative = histogram.withColumns(
            {"through": F.sum("size").over(window), "next": lead("bucket").over(window)}
        )
        ranked = cumulative.filter("through >= budget OR next IS NULL").withColumn(
            "place", row_number().over(window)
        )
        cutoffs = materialize_as_parquet(
            ranked.filter("place = 1").withColumn(
                "budget", expr("budget - (through - size)")
            )
        )
        thresholds.append(
            cutoffs.filter("is_single").selectExpr(
                "source_key", "draw + int(2 * budget > size) AS threshold"
            )
        )
        boundaries = cutoffs.filter("NOT is_single").select(
            "source_key", "n_docs", "budget", "bucket"
        )
        if boundaries.isEmpty():
            break
    return reduce(DataFrame.union, thresholds)
