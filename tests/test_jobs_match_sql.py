"""Check that each job with a reference SQL query matches it on typical, edge-case and empty tables."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from airtally.plans.index import JOB_MODULES, discover_all_jobs, discover_jobs
from airtally.session import session_settings
from tests.support import LOW_THRESHOLD_CONF, assert_same_rows, query

JOBS = discover_all_jobs()

# Jobs that switch to a different query plan for hot keys or large lookup tables.
JOBS_WITH_ALTERNATE_PLAN = (
    "stream_enrich_samples",
    "stream_anomaly_sessions",
    "stream_band_changes",
    "stream_corroborated_anomalies",
    "rank_at_time",
    "answer_panel_requests",
    "field_series",
    "rolling_day_particulates",
    "smoothed_pm25",
    "hour_of_day_profile",
    "exposure_by_band",
    "pollution_zones",
    "anomaly_episodes",
    "spike_readings",
    "stuck_values",
    "peer_deviation",
    "sensor_location_history",
    "nearest_sensors",
    "incremental_hourly_rollup",
    "serve_panel_views",
    "withdraw_faulty_temperatures",
)


def find_statements() -> dict[str, str]:
    statements = {}
    for module in JOB_MODULES:
        if importlib.util.find_spec(f"{module.__name__}_sql"):
            constants = vars(importlib.import_module(f"{module.__name__}_sql"))
            statements |= {
                name: constants[name.upper()]
                for name in discover_jobs(module)
                if name.upper() in constants
            }
    return statements


STATEMENTS = find_statements()


@pytest.fixture(scope="class")
def results(request, spark):
    """Yield futures for the class's selected jobs, keyed by job name.

    Jobs run concurrently because a single job leaves most cores idle on small tables.
    """
    data_dir = request.getfixturevalue(request.cls.folder)
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with session_settings(
        spark, getattr(request.cls, "settings", {})
    ), ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


class TestOnTheFleet:
    folder = "fleet_dir"

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_matches(self, results, fleet_dir, name):
        assert_same_rows(results[name].result(), query(fleet_dir, STATEMENTS[name]))


class TestOnAwkwardRows:
    folder = "awkward_dir"

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_matches(self, results, awkward_dir, name):
        assert results[name].result().num_rows > 0
        assert_same_rows(results[name].result(), query(awkward_dir, STATEMENTS[name]))


class TestWithEveryKeyHot:
    folder = "awkward_dir"
    settings = LOW_THRESHOLD_CONF

    @pytest.mark.parametrize("name", JOBS_WITH_ALTERNATE_PLAN)
    def test_matches(self, results, awkward_dir, name):
        assert_same_rows(results[name].result(), query(awkward_dir, STATEMENTS[name]))


class TestWithHugeValues:
    folder = "spiked_dir"

    @pytest.mark.parametrize(
        "name",
        [name for name in JOBS_WITH_ALTERNATE_PLAN if not name.startswith("stream_")],
    )
    def test_matches(self, results, spiked_dir, name):
        assert_same_rows(results[name].result(), query(spiked_dir, STATEMENTS[name]))


class TestWithHugeValuesAndEveryKeyHot(TestWithHugeValues):
    settings = LOW_THRESHOLD_CONF


class TestOnEmptyTables:
    folder = "empty_dir"

    @pytest.mark.parametrize("name", STATEMENTS)
    def test_matches(self, results, empty_dir, name):
        assert_same_rows(results[name].result(), query(empty_dir, STATEMENTS[name]))

    @pytest.mark.parametrize("name", [name for name in JOBS if name not in STATEMENTS])
    def test_jobs_without_reference_sql_return_no_rows(self, results, name):
        assert results[name].result().num_rows == 0
