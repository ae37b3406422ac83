"""Test merge queries on the large-data code paths, with many partitions and no broadcast joins."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rowferry.operators import joins
from rowferry.queries.catalog import all_queries, get_reference_sql
from rowferry.sources import tables
from tests.helpers import assert_equals_sql, settings

MERGE_QUERY_NAMES = [
    "stream_cdc",
    "stream_address_history",
    "stream_revenue_deltas",
    "stream_upsert",
    "held_change_release",
    "sales_view_refresh",
    "cdc_catch_up",
    "serve_target",
    "cdc_load_expired_log",
    "cdc_load_soft_delete",
    "merge_cdc",
    "update_where",
]


@pytest.fixture(scope="module")
def results(spark, folders):
    def run_query(name):
        return all_queries()[name](spark, folders["awkward"]).toArrow()

    no_broadcasts = settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with pytest.MonkeyPatch.context() as patch, no_broadcasts, ThreadPoolExecutor(
        4
    ) as pool:
        patch.setattr(joins, "MOST_BROADCAST_ROWS", 0)
        patch.setattr(tables, "range_rows", lambda table_rows: 3)
        return {name: pool.submit(run_query, name) for name in MERGE_QUERY_NAMES}


@pytest.mark.parametrize("name", MERGE_QUERY_NAMES)
def test_query_matches_reference_sql_on_large_data_path(results, folders, name):
    assert_equals_sql(
        results[name].result(),
        get_reference_sql(all_queries()[name]),
        folders["awkward"],
    )
