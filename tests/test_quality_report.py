"""The quality report counts each kind of fault in tables made up for the test."""

import datetime as dt

from idweave.operators.quality import event_rule_reasons


def test_only_unknown_users_are_joined_to_events(spark):
    known = spark.range(20_000).selectExpr("concat('known', id) AS user_id")
    events = known.selectExpr("cast(hash(user_id) AS string) AS event_id", "user_id").unionByName(
        spark.createDataFrame([("a", "X"), ("b", None), ("c", "target")], "event_id string, user_id string"))
    events = events.selectExpr("*", "'p' AS product_id", "'view' AS event_type", "timestamp_ntz'2024-05-01' AS event_timestamp")
    swaps = spark.createDataFrame([("known1", "target")], "old_user_id string, new_user_id string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")  # less than the known IDs take
    try:
        judged = event_rule_reasons(events, known, swaps)
        assert {(r.event_id, *r.reasons) for r in judged.filter("size(reasons) > 0").collect()} == {("a", "unknown_user"), ("b", "null_user_id")}
        assert "SortMergeJoin" not in judged._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
