"""The stored-table refresh reproduces the directly computed tables, with and without a crash."""

from pyspark.sql import functions as F

from idweave.operators.bronze import bronze_user_events
from idweave.plans import jobs
from idweave.plans.refresh import STORED_TABLES, RefreshPipeline, replay_successful_runs, replay_with_failures, scheduled_runs
from tests.compare import rows_of_spark
import pytest

from tests.test_golden_scenario import golden_tables


@pytest.fixture
def root(write_raw):
    return golden_tables(write_raw)


def _rows(df):
    return sorted(rows_of_spark(df), key=repr)


def test_replay_matches_direct_jobs(spark, root, tmp_path):
    pipe = replay_successful_runs(spark, root, str(tmp_path / "store"))
    for name in STORED_TABLES:
        assert _rows(pipe.store.read(name)) == _rows(getattr(jobs, name)(spark, root)), name


def test_restart_after_failure_reaches_the_same_state(spark, root, tmp_path):
    pipe = replay_with_failures(spark, root, str(tmp_path / "store"))
    assert [a["status"] for a in pipe.audit][:2] == ["success", "stopped"]
    for name in ("bronze_user_events", "bronze_orders", "bronze_identity_map", "identity_history",
                 "events_point_in_time", "cohort_retention"):
        assert _rows(pipe.store.read(name)) == _rows(getattr(jobs, name)(spark, root)), name
    # Rerunning the last run loads nothing new and adds no history version.
    before = _rows(pipe.store.read("identity_history"))
    from idweave.plans.refresh import scheduled_runs
    pipe.refresh(scheduled_runs(pipe.raw.runs)[-1:])
    assert _rows(pipe.store.read("identity_history")) == before


def test_a_stopped_refresh_adds_to_bronze_without_rewriting_it(spark, root, tmp_path):
    pipe = RefreshPipeline(spark, root, str(tmp_path / "store"))
    runs = scheduled_runs(pipe.raw.runs)
    for run in (runs[0], runs[-1]):
        pipe.refresh([run], stop_after_bronze=True)
    folders = pipe.store._current("bronze_user_events")
    assert len(folders) == 2 and spark.read.parquet(folders[1]).filter(F.col("ingestion_timestamp") <= F.lit(runs[0].started_at)).isEmpty()
    seen = pipe.raw.events.filter(F.col("ingestion_timestamp") <= F.lit(runs[-1].started_at))
    assert _rows(pipe.store.read("bronze_user_events")) == _rows(bronze_user_events(seen))
