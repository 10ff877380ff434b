"""Compare each plan with its reference SQL on stored, edge-case and empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from footfall.plans import all_plans
from footfall.streaming import replay
from tests.awkward import generate_edge_case_tables, store
from tests.comparing import assert_matches_sql, get_reference_sql

PLANS = all_plans()
PLANS_WITH_STATEMENT = [name for name, plan in PLANS.items() if get_reference_sql(plan)]


@pytest.fixture(scope="class")
def results(request, spark, data_dir):
    """Yield futures for the class's selected plans, which are small enough to run concurrently."""
    tests = [item for item in request.session.items if item.cls is request.cls]
    plan_names = [test.callspec.params["name"] for test in tests]

    def run_plan(name):
        return PLANS[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_plan, name) for name in plan_names}
    pool.shutdown(cancel_futures=True)


class TestStoredTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(data_root):
        return str(data_root / "sf0.01")

    @pytest.mark.parametrize("name", PLANS_WITH_STATEMENT)
    def test_matches_sql(self, results, data_dir, name):
        result = results[name].result()
        assert result.num_rows > 0
        assert_matches_sql(result, get_reference_sql(PLANS[name]), data_dir)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(spark, tmp_path_factory):
        return store({}, tmp_path_factory.mktemp("empty"))

    @pytest.mark.parametrize("name", PLANS)
    def test_matches_sql_or_returns_no_rows(self, results, data_dir, name):
        if name in PLANS_WITH_STATEMENT:
            assert_matches_sql(
                results[name].result(), get_reference_sql(PLANS[name]), data_dir
            )
        else:
            assert results[name].result().num_rows == 0


@pytest.mark.usefixtures("everything_is_large")
class TestEdgeCaseTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def data_dir(spark, tmp_path_factory):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(replay, "ROWS_PER_DELIVERY", 800)
            yield store(
                generate_edge_case_tables(seed=1), tmp_path_factory.mktemp("awkward")
            )

    @pytest.mark.parametrize("name", PLANS_WITH_STATEMENT)
    def test_matches_sql(self, results, data_dir, name):
        result = results[name].result()
        assert result.num_rows > 0
        assert_matches_sql(result, get_reference_sql(PLANS[name]), data_dir)
