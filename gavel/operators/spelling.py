"""Consistency checks for product names, across trades and against the instrument dimension."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, levenshtein, upper

from gavel.functions import money
from gavel.operators.marts import totals_rollup_exprs, aggregate_totals

MAX_EDITS = 2


def instrument_trade_counts(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count the trades for each instrument, matching product names case-insensitively."""
    trade_counts = aggregate_totals(trades, "product").selectExpr(
        "upper(product) AS name", "n_events"
    )
    joined = instruments.join(trade_counts, expr("upper(product) = name"), "left")
    return joined.groupBy("product", "sector").agg(
        expr("zeroifnull(sum(n_events)) AS n_events")
    )


def name_conflicts(trades: DataFrame) -> DataFrame:
    """Return product ids with multiple names, their most frequent name, and the other names' trades and revenue."""
    name_totals = aggregate_totals(trades, "product_id", "product")
    product_totals = name_totals.groupBy("product_id").agg(
        *totals_rollup_exprs(),
        expr("count(*) AS n_names"),
        expr(
            "min(struct(-n_events, product IS NULL, product, n_events, total_amount)) AS main"
        ),
    )
    return product_totals.filter("n_names > 1").selectExpr(
        "product_id",
        "main.product AS main_product",
        "n_names",
        "n_events",
        "n_events - main.n_events AS stray_events",
        f"total_amount - {money.cast_to_total('main.total_amount')} AS stray_amount",
    )


def _name_segment_sql(name: str, max_edits: int, shift: str = "0") -> str:
    """Return SQL for segment ``piece`` of a ``listed_length`` name split into ``max_edits + 1``, offset by ``shift``."""
    start, end = (
        f"({index} * listed_length div {max_edits + 1})"
        for index in ("piece", "(piece + 1)")
    )
    return (
        f"substr({name}, int(greatest({start} + {shift}, 0) + 1), int({end} - {start}))"
    )


def unclassified_products(
    trades: DataFrame, instruments: DataFrame, max_edits: int = MAX_EDITS
) -> DataFrame:
    """Return unmatched product names with their totals and the closest instrument name within ``max_edits``.

    To avoid a cross join, each instrument name is split into ``max_edits + 1`` segments. Any misspelling within the
    limit preserves one segment, with no more edits on either side of it than there are segments on that side, so an
    equi-join on segments finds every candidate (Li et al., "Pass-Join", 2011).
    """
    instrument_names = instruments.selectExpr(
        "product AS listed", "upper(product) AS listed_name"
    )
    segments = instrument_names.selectExpr(
        "*",
        "length(listed_name) AS listed_length",
        f"explode(sequence(0, {max_edits})) AS piece",
    ).withColumn("text", expr(_name_segment_sql("listed_name", max_edits)))

    product_totals = aggregate_totals(trades, "product").withColumn(
        "name", upper("product")
    )
    probes = (
        product_totals.join(instrument_names, expr("name = listed_name"), "left_anti")
        .selectExpr("*", f"explode(sequence(-{max_edits}, {max_edits})) AS longer_by")
        .selectExpr(
            "*",
            "length(name) + longer_by AS listed_length",
            f"explode(sequence(0, {max_edits})) AS piece",
        )
        .selectExpr("*", "explode(sequence(-piece, piece)) AS shift")
        .filter(f"abs(longer_by + shift) <= {max_edits} - piece")
        .withColumn(
            "text", expr(_name_segment_sql("nullif(name, '')", max_edits, "shift"))
        )
    )

    candidates = probes.join(segments, ["listed_length", "piece", "text"], "left")
    scored = candidates.withColumn(
        "distance", levenshtein("name", "listed_name", max_edits)
    )
    best_matches = scored.groupBy("product", "n_events", "total_amount").agg(
        expr("min(struct(distance, listed)) FILTER (WHERE distance >= 0) AS nearest")
    )
    suggestion_exprs = (
        "nearest.listed AS suggested_product",
        "bigint(nearest.distance) AS distance",
    )
    return best_matches.selectExpr(
        "product", "n_events", "total_amount", *suggestion_exprs
    )
