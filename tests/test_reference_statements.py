"""Every job with a reference statement returns exactly the statement's rows."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from tidewater.plans import (
    bronze,
    dashboards,
    feed,
    silver,
    silver_sql,
)

ORDERED = {dashboards.coin_history}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,statement",
    [(silver.exact_median, silver_sql.EXACT_MEDIAN), (silver.daily_version_replay, silver_sql.DAILY_VERSION_REPLAY)],
    ids=["exact_median", "daily_version_replay"],
)
def test_bucketed_medians_match_statement(spark, scale, job, statement):
    """Tiny buckets force the ranked path that large inputs take."""
    from tests.conftest import data_root

    root = data_root(scale)
    assert_same_rows(job(spark, root, values_per_bucket=5), duck_for(root), statement)
