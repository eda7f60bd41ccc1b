"""Published results are read by name in later sessions, and views follow their tables."""

from idweave.plans import jobs
from idweave.sources.reporting import ReportingLayer
from tests.compare import rows_of_spark
from tests.test_golden_scenario import golden_tables

TABLES = ["cohort_retention", "cohort_retention_pivot", "customer_metrics", "customer_value_metrics", "daily_active_users"]


def rows(df):
    return sorted(rows_of_spark(df), key=repr)


def test_another_session_reads_every_result_by_name(spark, write_raw, tmp_path):
    root, target = golden_tables(write_raw), str(tmp_path / "layer")
    jobs.publish_reporting_layer(spark, root, target)
    got = jobs.publish_reporting_layer(spark, root, target)  # publishing again adds nothing
    later = spark.newSession()
    ReportingLayer(later, target)
    want = []
    for name in [*TABLES, *jobs.REPORTING_VIEWS]:
        direct = rows(getattr(jobs, name)(spark, root))
        assert rows(later.table(name)) == direct, name
        want.append((name, "table" if name in TABLES else "view", len(direct)))
    assert rows(got) == sorted(want, key=repr)
    assert not spark.catalog.tableExists("customer_metrics")


def test_a_view_follows_its_table(spark, tmp_path):
    layer = ReportingLayer(spark.newSession(), str(tmp_path / "layer"))
    layer.publish({"numbers": layer.spark.range(3)}, {"total": "SELECT sum(id) AS n FROM numbers"})
    assert layer.spark.table("total").first().n == 3
    layer.publish({"numbers": layer.spark.range(5)})
    assert layer.spark.table("total").first().n == 10
    assert sorted(layer.row_counts()) == [("numbers", "table", 5), ("total", "view", 1)]
