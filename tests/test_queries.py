"""Compare each named query with its reference SQL on typical, edge-case and empty tables."""

from pathlib import Path

import pytest

from gavel.queries import cleaning, quality, refresh
from gavel.queries.catalog import JOBS, QUERIES, get_reference_sql
from gavel.schemas import BUSINESS_KEY
from gavel.sources import dataset
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.datasets import utc_time
from tests.faults import losing_executors
from tests.sessions import cluster_conditions, run_selected_queries

QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"
WITH_SQL = [name for name, query_fn in QUERIES.items() if get_reference_sql(query_fn)]
QUERIES_WITH_MATERIALIZATION = [
    "feed_to_marts",
    "merge_new_trades",
    "stream_live_operations",
    "stream_customer_sessions",
    "price_jumps",
]
ORDERED_BY = {
    "top_products_by_revenue": "product",
    "top_volatile_products": "product",
    "payment_share": "total_amount",
    "revenue_pulse": "minute",
    "dashboard_minute_series": "minute",
    "latest_raw_records": "customer_id",
}


@pytest.fixture(scope="module")
def ordinary_results(request, spark, small_dir):
    return run_selected_queries(request, QUERIES, spark, small_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with cluster_conditions(spark):
        return run_selected_queries(request, QUERIES, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected_queries(request, QUERIES, spark, empty_dir)


@pytest.fixture(scope="module")
def extreme_results(request, spark, extreme_dir):
    return run_selected_queries(request, QUERIES, spark, extreme_dir)


@pytest.fixture(scope="module")
def recomputed_results(request, spark, awkward_dir):
    with cluster_conditions(spark), losing_executors(spark):
        return run_selected_queries(request, QUERIES, spark, awkward_dir)


def check_query_result(results, name, data_dir):
    result = results[name].result()
    expected = run_sql(get_reference_sql(QUERIES[name]), data_dir)
    assert_same_rows(result, expected)
    if name in ORDERED_BY:
        assert collect_rows(result.select([ORDERED_BY[name]])) == collect_rows(
            expected.select([ORDERED_BY[name]])
        )
    return result


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_typical_tables(ordinary_results, small_dir, name):
    check_query_result(ordinary_results, name, small_dir)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_edge_case_tables(awkward_results, awkward_dir, name):
    assert check_query_result(awkward_results, name, awkward_dir).num_rows > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(empty_results, empty_dir, name):
    if name in WITH_SQL:
        check_query_result(empty_results, name, empty_dir)
    else:
        assert empty_results[name].result().num_rows == (
            1 if name == "run_log_append" else 0
        )


@pytest.mark.parametrize("name", QUERIES)
def test_query_docs_are_up_to_date(empty_results, name):
    description = QUERIES[name].__doc__.replace("``", "`")
    columns = ", ".join(empty_results[name].result().schema.names)
    assert (
        f"| `{name}` | {description} | {columns} |"
        in QUERY_DOCS_PATH.read_text().splitlines()
    )


@pytest.mark.parametrize("name", QUERIES_WITH_MATERIALIZATION)
def test_executor_loss_does_not_change_results(recomputed_results, awkward_dir, name):
    check_query_result(recomputed_results, name, awkward_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_succeeds_on_extreme_values(extreme_results, name):
    extreme_results[name].result()


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        ("curated_operations", refresh.CURATED_WITHOUT_LOAD_TIME_SQL),
        ("refresh_curated", refresh.CURATED_WITHOUT_LOAD_TIME_SQL),
        ("refresh_curated_from_text", refresh.CURATED_FROM_TEXT_WITHOUT_LOAD_TIME_SQL),
    ],
    ids=["computed", "stored", "stored_from_text"],
)
def test_curated_rows_share_one_load_timestamp(spark, awkward_dir, name, statement):
    result = QUERIES[name](spark, awkward_dir).toArrow()
    assert_same_rows(result.drop_columns("loaded_at"), run_sql(statement, awkward_dir))
    assert len(result["loaded_at"].unique().drop_null()) == 1


def test_every_trade_has_lineage_columns(spark, awkward_dir):
    keys = collect_rows(
        run_sql(cleaning.CLEAN_TRADES_SQL, awkward_dir).select(BUSINESS_KEY)
    )
    lineage_df = QUERIES["lineage_columns"](
        spark, awkward_dir, as_of=utc_time("12:00:00")
    )
    assert_same_rows(
        lineage_df, [(*key, "REALTIME", utc_time("12:00:00")) for key in keys]
    )


def test_dry_run_is_appended_to_run_log(spark, awkward_dir):
    log_df = refresh.run_log_append(spark, awkward_dir)
    assert_same_rows(
        log_df.filter("process != 'dry_run'"),
        dataset.read(spark, awkward_dir, "run_log"),
    )
    expected_counts = collect_rows(
        run_sql(quality.QUALITY_SUMMARY_SQL, awkward_dir).drop_columns("discard_pct")
    )
    assert (
        collect_rows(
            log_df.filter("process = 'dry_run'").select(
                "source_rows", "target_rows", "dup_rows"
            )
        )
        == expected_counts
    )
