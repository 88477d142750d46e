"""Check that every query with reference SQL matches DuckDB and has a scalable plan."""

from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from gatebook.plans.season import RawSeason
from gatebook.queries import expected
from gatebook.queries.index import QUERIES
from tests import plans
from tests.comparing import assert_matches_sql

QUERIES_WITH_EXPECTED_SQL = [name for name in QUERIES if name in expected.names()]


def check(spark, name, data_dir):
    assert_matches_sql(QUERIES[name](spark, data_dir), expected.sql(name), data_dir)


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently on one season, cleaning its data only once."""
    data_dir = request.getfixturevalue(request.param)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    # Reverse the order so the long-running jobs, which are listed last, start first.
    names = [
        case["name"] for case in reversed(cases) if case["comparisons"] == request.param
    ]
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        patch.setattr(RawSeason, "open", classmethod(cache(RawSeason.open.__func__)))
        plans.check_every_plan(patch)
        return {name: pool.submit(check, spark, name, data_dir) for name in names}


@pytest.mark.parametrize("name", QUERIES_WITH_EXPECTED_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "name",
    [
        "upsell_candidates",
        "game_performance",
        "last_touch_attribution",
        "merge_and_number",
    ],
)
def test_results_are_independent_of_session_config(spark, awkward_dir, configure, name):
    configure(
        {
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.sql.ansi.enabled": "false",
        }
    )
    check(spark, name, awkward_dir)
