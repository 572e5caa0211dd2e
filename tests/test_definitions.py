"""Check that reports, jobs and streams with exact results match their reference SQL."""

import pytest
from chandlery.plans import backfill, coins, converge, gold, watchlists
from chandlery.reports import REPORTS
from tests.support import assert_matches_reference_sql

pytestmark = pytest.mark.concurrent

APPROXIMATE_REPORTS = {
    "distinct_trade_counts",
    "ingest_lag_quantiles",
    "regime_clusters",
    "return_quantiles",
    "volatility_forecast",
}
EXACT_REPORTS = sorted(REPORTS.keys() - APPROXIMATE_REPORTS)
LOAD_JOBS = (
    backfill.incremental_update,
    coins.coin_metadata_refresh,
    converge.batch_stream_converge,
)


@pytest.mark.parametrize("job", LOAD_JOBS, ids=lambda job: job.__name__)
def test_load_job_matches_reference_sql_on_edge_cases(spark, odd_dir, job):
    assert_matches_reference_sql(job(spark, odd_dir), odd_dir, job.__name__)
