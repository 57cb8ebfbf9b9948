"""Tests that jobs with reference SQL match DuckDB on supplied, edge-case and empty datasets."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from tests.shops import ORDERS_HEADER
from tests.support import (
    make_archive_tables,
    assert_matches_sql,
    configured,
    supplied,
    write_shop,
)
from tillwise.operators import baskets, components, cooccurrence, lists, ordered
from tillwise.plans.registry import discover_jobs
from tillwise.plans.statements import list_sql_jobs

JOBS = discover_jobs()


def checker(request, spark, data_dir: str) -> Iterator[Callable[[str], pa.Table]]:
    """Run the selected tests' jobs concurrently, since query planning dominates their runtime."""

    def run_job(job: str) -> pa.Table:
        return JOBS[job](spark, data_dir).toArrow()

    def check_job(job: str) -> pa.Table:
        result = futures[job].result()
        if job in list_sql_jobs():
            assert_matches_sql(result, job, data_dir)
        return result

    selected_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        job: pool.submit(run_job, job)
        for job in (i.callspec.params["job"] for i in selected_tests)
    }
    yield check_job
    pool.shutdown(cancel_futures=True)


class TestSuppliedTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def check_supplied(request, spark):
        yield from checker(request, spark, supplied("sf0.01"))

    @pytest.mark.parametrize("job", list_sql_jobs())
    def test_result_matches_reference_sql(self, check_supplied, job):
        assert check_supplied(job).num_rows > 0


class TestAwkwardTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def check_awkward(request, spark, awkward):
        """Lower the thresholds so that this small dataset exercises the hot-key code paths."""
        settings = {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 20,
        }
        with configured(spark, settings), pytest.MonkeyPatch.context() as patch:
            patch.setattr(ordered, "MIN_HOT_ROWS", 5)
            patch.setattr(cooccurrence, "HEAVY_GROUP_ITEMS", 10)
            patch.setattr(cooccurrence, "MIN_TILE_PAIRS", 10)
            patch.setattr(cooccurrence, "POPULAR_ITEM_GROUPS", 10)
            patch.setattr(components, "BATCHES_AT_ONCE", 1)
            patch.setattr(baskets, "SHORT_BASKET", 6)
            patch.setattr(lists, "PAGE_BITS", 3)
            yield from checker(request, spark, awkward)

    @pytest.mark.parametrize("job", JOBS)
    def test_job_handles_edge_cases(self, check_awkward, job):
        assert check_awkward(job).num_rows > 0


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def check_empty(request, spark, tmp_path_factory):
        archive_tables = make_archive_tables({1: {"orders.csv": [ORDERS_HEADER]}})
        yield from checker(
            request,
            spark,
            write_shop(tmp_path_factory.mktemp("empty"), **archive_tables),
        )

    @pytest.mark.parametrize("job", JOBS)
    def test_job_handles_empty_input(self, check_empty, job):
        check_empty(job)


def test_every_sql_statement_has_a_registered_job():
    assert set(list_sql_jobs()) <= set(JOBS)
