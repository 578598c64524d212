"""Tests that filtering by keys returns the same rows whichever join strategy the key count selects."""

import pytest
from pyspark.sql.functions import col

from gavel.llm import membership
from gavel.operators import skew
from tests.compare import assert_same_rows
from tests.llm.texts import make_documents_df

STRATEGY_THRESHOLDS = {"broadcast": (10_000, 1), "screened": (0, 1), "joined": (0, 0)}


@pytest.mark.parametrize(
    ("max_rows", "max_bitmaps"), STRATEGY_THRESHOLDS.values(), ids=STRATEGY_THRESHOLDS
)
def test_each_strategy_handles_nulls_duplicates_and_name_collisions(
    spark, monkeypatch, max_rows, max_bitmaps
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", max_rows)
    monkeypatch.setattr(membership, "MAX_BITMAPS", max_bitmaps)
    ids = [None, None, 3, 4, *range(20_000)]
    filter_keys = {None, *range(0, 20_000, 3)}
    df = make_documents_df(spark, list(map(str, ids)), ids, key=ids, row=ids)
    keys_df = make_documents_df(
        spark, [""] * (len(filter_keys) + 1), [3, *filter_keys]
    ).selectExpr("doc_id AS id")
    for how, keep_matches in (("semi", True), ("anti", False)):
        actual_df = membership.filter_by_keys(df, keys_df, {"id": col("doc_id")}, how)
        assert actual_df.columns == df.columns
        assert_same_rows(
            actual_df,
            [
                (key, str(key), key, key)
                for key in ids
                if (key in filter_keys) == keep_matches
            ],
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df, keys_df = (
        spark.range(count).selectExpr("id AS key") for count in (100_000, 20_000)
    )
    flagged_df = membership.with_bloom_filter_flag(df, keys_df, 20_000).filter(
        "maybe_listed"
    )
    true_positives, false_positives = flagged_df.selectExpr(
        "count_if(key < 20000)", "count_if(key >= 20000)"
    ).first()
    assert true_positives == 20_000 and false_positives < 0.01 * 80_000
