"""Named jobs over a raw snapshot: ``job(spark, root) -> DataFrame``.

``root`` is the folder holding the raw tables (``raw_user_events``,
``raw_orders``, ``raw_identity_map``, ``customer_base``, ``refresh_runs``).
Each job builds only the layers it needs; nothing is collected to the
driver except the refresh schedule and single scalars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idweave.functions.columns import DEFAULT_AS_OF
from idweave.operators import activity as A
from idweave.operators import approx as X
from idweave.operators import bronze as B
from idweave.operators import cohorts as C
from idweave.operators import customers as M
from idweave.operators import enrich as E
from idweave.operators import feeds as FD
from idweave.operators import identity as I
from idweave.operators import journeys as J
from idweave.operators import quality as Q
from idweave.plans.layers import Layers
from idweave.session import cut_lineage

# --- bronze -------------------------------------------------------------------------------


def bronze_user_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed events, latest delivery per event_id."""
    return Layers(spark, root).bronze_events


def bronze_orders(spark: SparkSession, root: str) -> DataFrame:
    """Typed orders with whole-number amounts, latest delivery per order_id."""
    return Layers(spark, root).bronze_orders


def bronze_identity_map(spark: SparkSession, root: str) -> DataFrame:
    """Swap edges, latest delivery per (old, new) pair."""
    return Layers(spark, root).bronze_edges


# --- identity -----------------------------------------------------------------------------


def identity_current(spark: SparkSession, root: str) -> DataFrame:
    """Current unified customer for every known user ID."""
    return Layers(spark, root).identity_current


def identity_history(spark: SparkSession, root: str) -> DataFrame:
    """Type-2 history of each user's unified ID across the successful refreshes."""
    return Layers(spark, root).identity_history


def history_as_of(spark: SparkSession, root: str, as_of: str = "2024-04-01 00:00:00") -> DataFrame:
    """The identity mapping and its history as published at a past instant."""
    raw = Layers(spark, root).raw
    return I.history_as_of(raw.identity_map, raw.customers, raw.runs, as_of)


def identity_history_by_value(spark: SparkSession, root: str) -> DataFrame:
    """History that versions on a changed unified ID, dated by the refresh start."""
    lay = Layers(spark, root)
    return I.identity_history_by_value(lay.history_segments, lay.run_cutoffs)


def identity_merge_audit(spark: SparkSession, root: str) -> DataFrame:
    """Users whose unified ID changed at each refresh, and which kind of swap changed it."""
    lay = Layers(spark, root)
    return I.identity_merge_audit(lay.history_segments, lay.versioned_paths, lay.raw.runs)


def identity_chain(spark: SparkSession, root: str) -> DataFrame:
    """Every simple swap path with its start, end, hops and last-hop time."""
    return Layers(spark, root).paths.select("old_user_id", "new_user_id", "effective_from", "hops")


def latest_reachable(spark: SparkSession, root: str) -> DataFrame:
    """Per swapped-away ID, the reachable ID whose path ends with the latest swap."""
    return I.latest_reachable(Layers(spark, root).paths)


def terminal_identities(spark: SparkSession, root: str) -> DataFrame:
    """Swap targets that are never swapped away themselves."""
    return I.terminal_identities(Layers(spark, root).bronze_edges)


def user_universe(spark: SparkSession, root: str) -> DataFrame:
    """Every ID the mapping must cover: customers plus swap targets."""
    lay = Layers(spark, root)
    return I.user_universe(lay.raw.customers, lay.bronze_edges)


def identity_components(spark: SparkSession, root: str) -> DataFrame:
    """IDs grouped into undirected connected clusters of swaps."""
    return I.identity_components(Layers(spark, root).bronze_edges)


def graph_identity_resolution(spark: SparkSession, root: str, max_device_users: int = 5) -> DataFrame:
    """IDs grouped into persons by swaps and by devices that few IDs share."""
    lay = Layers(spark, root)
    ids = lay.raw.customers.select("user_id").union(lay.bronze_events.select("user_id")).union(lay.bronze_orders.select("user_id"))
    found = I.persons(lay.bronze_edges, lay.bronze_events, ids, max_device_users)
    return E.attach_current(found, lay.identity_current)


def identity_cycles(spark: SparkSession, root: str) -> DataFrame:
    """IDs lying on a directed swap cycle, grouped by strongly connected set."""
    return I.identity_cycles(Layers(spark, root).bronze_edges)


def identity_chain_depths(spark: SparkSession, root: str) -> DataFrame:
    """How many swap hops separate users from their unified ID."""
    segs = Layers(spark, root).current_segments
    return segs.groupBy(F.col("hops").cast("int").alias("hops")).agg(F.count("*").alias("users"))


def apply_identity_swaps(spark: SparkSession, root: str) -> DataFrame:
    """Each event's user rewritten by one effective-dated swap hop."""
    lay = Layers(spark, root)
    return E.apply_identity_swaps(lay.bronze_events, lay.bronze_edges)


def identity_swap_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Swaps per day, split into merges into known customers and renames."""
    lay = Layers(spark, root)
    known = lay.raw.customers.filter(F.col("user_id").isNotNull()).select(
        F.col("user_id").alias("_c")).distinct()
    edges = lay.bronze_edges
    tagged = edges.join(known, edges["new_user_id"] == known["_c"], "left")
    out = tagged.groupBy(F.to_date("effective_from").alias("swap_date")).agg(
        F.count("*").alias("swaps"), F.count("_c").alias("merges"))
    return out.select("swap_date", "swaps", "merges", (F.col("swaps") - F.col("merges")).alias("renames"))


# --- enrichment ---------------------------------------------------------------------------


def events_latest_identity(spark: SparkSession, root: str) -> DataFrame:
    """Bronze events with their current unified customer."""
    return Layers(spark, root).events_latest


def events_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Bronze events with the unified customer in force when they happened."""
    return Layers(spark, root).events_pit


def orders_latest_identity(spark: SparkSession, root: str) -> DataFrame:
    """Bronze orders with their current unified customer."""
    return Layers(spark, root).orders_latest


def orders_point_in_time(spark: SparkSession, root: str) -> DataFrame:
    """Bronze orders with the unified customer in force at order time (history only)."""
    return Layers(spark, root).orders_pit


def customer_timeline(spark: SparkSession, root: str) -> DataFrame:
    """All events, orders and ID swaps of each unified customer in order of time."""
    lay = Layers(spark, root)
    swaps = E.attach_current(lay.bronze_edges, lay.identity_current, "old_user_id")
    return J.customer_timeline(lay.events_latest, lay.orders_latest, swaps)


def order_journeys(spark: SparkSession, root: str) -> DataFrame:
    """What led to each order: the customer's app activity since their previous one."""
    lay = Layers(spark, root)
    return J.order_journeys(lay.orders_latest, lay.events_latest)


def active_user_restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each day's active-user count changed since it was first published, and why."""
    from idweave.operators.restatements import active_user_restatements as restate
    lay = Layers(spark, root)
    # Dealt out by event once, for the present table and for what earlier refreshes saw.
    deliveries = lay.raw.events.repartition("event_id")
    today = E.events_point_in_time(B.bronze_user_events(deliveries), lay.identity_history, lay.identity_current)
    return restate(deliveries, lay.history_segments, A.daily_active_users(today), lay.raw.runs, lay.run_cutoffs)


# --- customers ----------------------------------------------------------------------------


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """For each product, the ten others most often bought by the same unified customers."""
    from idweave.operators.recommend import product_recommendations as recommend
    return recommend(Layers(spark, root).events_latest.filter("event_type = 'purchase'"))


def customer_change_feed(spark: SparkSession, root: str, feed_root: str | None = None) -> DataFrame:
    """Customers whose order value or segment each refresh changed, published refresh by refresh."""
    from idweave.plans.change_feed import ChangeFeed, customer_changes
    from idweave.plans.refresh import new_store_root, scheduled_runs
    lay, feed = Layers(spark, root), ChangeFeed(spark, feed_root or f"{new_store_root(spark)}/customer_changes")
    runs = scheduled_runs(lay.raw.runs)
    if runs:
        changes = customer_changes(lay.raw.orders, lay.history_segments, [r.started_at for r in runs])
        run_ids = F.array(*[F.lit(r.run_id).cast("bigint") for r in runs])
        feed.publish(changes.withColumn("run_id", F.element_at(run_ids, F.col("run"))).drop("run"), [r.run_id for r in runs])
    return feed.read()


def customer_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue, first/last order, lifetime and recency per unified customer."""
    return Layers(spark, root).customer_metrics


def customer_value_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, average order value, repeat flag and segments per unified customer."""
    return Layers(spark, root).customer_value_metrics


def repeat_rate_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Share of repeat customers in each value segment."""
    return M.repeat_rate_by_segment(Layers(spark, root).customer_value_metrics)


def monthly_revenue_by_segment(spark: SparkSession, root: str) -> DataFrame:
    """Orders and revenue per month and customer value segment."""
    lay = Layers(spark, root)
    return M.monthly_revenue_by_segment(lay.orders_latest, lay.customer_value_metrics)


def segment_migrations(spark: SparkSession, root: str) -> DataFrame:
    """Customers moving between value segments from one month's end to the next."""
    return M.segment_migrations(Layers(spark, root).orders_latest)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Why each order day's published revenue differs from the amounts delivered."""
    lay = Layers(spark, root)
    return M.revenue_reconciliation(lay.raw.orders, lay.identity_current)


def customer_rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 per unified customer."""
    return M.customer_rfm_scores(Layers(spark, root).customer_metrics)


def top_customers_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The 100 highest-revenue unified customers."""
    return M.top_customers_by_revenue(Layers(spark, root).customer_metrics)


def cohort_cumulative_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative revenue per customer of each first-order cohort, month by month."""
    return M.cohort_cumulative_revenue(Layers(spark, root).orders_latest)


def identity_fragmentation(spark: SparkSession, root: str) -> DataFrame:
    """How merged customers' IDs, events and revenue were split before merging."""
    lay = Layers(spark, root)
    return M.identity_fragmentation(lay.identity_current, lay.events_latest, lay.orders_latest)


def unified_customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """One profile row per unified customer: IDs, order value, segments, app activity."""
    lay = Layers(spark, root)
    return M.unified_customer_profile(lay.identity_current, lay.customer_value_metrics, lay.events_latest)


# --- activity -----------------------------------------------------------------------------


def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct unified customers and raw IDs per day."""
    return A.daily_active_users(Layers(spark, root).events_pit)


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct unified customers and raw IDs per Monday-started week."""
    return A.weekly_active_users(Layers(spark, root).events_pit)


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct unified customers and raw IDs per calendar month."""
    return A.monthly_active_users(Layers(spark, root).events_pit)


def rolling_28day_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Unified customers active in the trailing 28 days, for each day of 2024's first half."""
    return A.rolling_active_users(Layers(spark, root).events_pit)


def daily_event_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per day, unified customers reaching view, click, cart and purchase."""
    return A.daily_event_funnel(Layers(spark, root).events_pit)


def product_event_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per product, funnel counts and the view-to-purchase rate."""
    return A.product_event_funnel(Layers(spark, root).bronze_events)


def top_products_monthly(spark: SparkSession, root: str) -> DataFrame:
    """The ten most purchased products of each month."""
    return A.top_products_monthly(Layers(spark, root).bronze_events)


def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per app session: users, events, span and whether it had a purchase."""
    return A.session_summary(Layers(spark, root).bronze_events)


def shared_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices used by more than one unified customer."""
    return A.shared_devices(Layers(spark, root).events_latest)


def customer_reactivations(spark: SparkSession, root: str) -> DataFrame:
    """Returns after at least 30 quiet days."""
    return A.customer_reactivations(Layers(spark, root).events_pit)


# --- cohorts ------------------------------------------------------------------------------


def customer_first_activity(spark: SparkSession, root: str) -> DataFrame:
    """Each unified customer's first event and monthly cohort."""
    return Layers(spark, root).first_activity


def cohort_activity(spark: SparkSession, root: str) -> DataFrame:
    """Attributed events with cohort month and month offset."""
    lay = Layers(spark, root)
    return C.cohort_activity(lay.events_pit, lay.first_activity)


def cohort_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Unified customers per monthly activity cohort."""
    return C.cohort_sizes(Layers(spark, root).first_activity)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Share of each cohort active at each month offset."""
    return Layers(spark, root).cohort_retention


def cohort_decay(spark: SparkSession, root: str) -> DataFrame:
    """The retention curve per cohort, ordered for charting."""
    return C.cohort_decay(Layers(spark, root).cohort_retention)


def cohort_retention_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Retention heatmap: month offsets 0-4 as columns."""
    return C.retention_pivot(Layers(spark, root).cohort_retention)


def retention_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Compact retention matrix with offsets 0-2."""
    return C.retention_matrix(Layers(spark, root).cohort_retention)


def order_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Cohort retention measured by orders instead of app events."""
    return C.cohort_retention(Layers(spark, root).orders_latest, "order_timestamp")


# --- quality ------------------------------------------------------------------------------


def check_not_null_columns(spark: SparkSession, root: str) -> DataFrame:
    """NULL counts of the columns each bronze table requires."""
    return Q.check_not_null_columns(Layers(spark, root).bronze)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Business keys delivered more than once in the raw order and event feeds."""
    lay = Layers(spark, root)
    return Q.check_unique_keys(lay.raw.orders, lay.raw.events)


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    """Bronze events and orders with a type or status outside the accepted lists."""
    lay = Layers(spark, root)
    return Q.check_accepted_values(lay.bronze_events, lay.bronze_orders)


def check_future_events(spark: SparkSession, root: str) -> DataFrame:
    """Bronze events stamped after the check time."""
    return Q.check_future_events(Layers(spark, root).bronze_events)


def check_negative_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Bronze orders with a negative whole-number amount."""
    return Q.check_negative_amounts(Layers(spark, root).bronze_orders)


def duplicate_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """Event IDs delivered more than once, and whether the deliveries disagree."""
    return Q.duplicate_event_ids(Layers(spark, root).raw.events)


def conflicting_identity_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Old IDs swapped to more than one new ID."""
    return Q.conflicting_identity_mappings(Layers(spark, root).bronze_edges)


def self_identity_mappings(spark: SparkSession, root: str) -> DataFrame:
    """Swaps of an ID to itself."""
    return Q.self_identity_mappings(Layers(spark, root).bronze_edges)


def multiple_open_versions(spark: SparkSession, root: str) -> DataFrame:
    """Users with more than one open history version (a correct history has none)."""
    return Q.multiple_open_versions(Layers(spark, root).identity_history)


def unknown_event_users(spark: SparkSession, root: str) -> DataFrame:
    """Bronze events whose user is neither a customer nor a swap target."""
    lay = Layers(spark, root)
    return Q.unknown_event_users(lay.bronze_events, lay.raw.customers, lay.bronze_edges)


def identity_timing_violations(spark: SparkSession, root: str) -> DataFrame:
    """Events whose user ID was not valid at the event time."""
    lay = Layers(spark, root)
    return Q.identity_timing_violations(lay.bronze_events, lay.bronze_edges)


def unresolved_events(spark: SparkSession, root: str) -> DataFrame:
    """Point-in-time events left without a unified customer."""
    return Q.unresolved_events(Layers(spark, root).events_pit)


def quarantine_invalid_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw events breaking a bronze rule, with the reasons."""
    lay = Layers(spark, root)
    judged = Q.event_rule_reasons(lay.raw.events, lay.raw.customers, lay.raw.identity_map)
    return Q.split_quarantine(judged)[1]


def quarantine_invalid_orders(spark: SparkSession, root: str) -> DataFrame:
    """Raw orders breaking a bronze rule, with the reasons."""
    return Q.split_quarantine(Q.order_rule_reasons(Layers(spark, root).raw.orders))[1]


def data_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Failing rows or keys per data test of the refresh."""
    from idweave.plans.report import quality_report
    lay = Layers(spark, root)
    return quality_report(lay.bronze, lay.raw.customers, lay.identity_history, lay.events_pit, lay.as_of)


# --- feeds --------------------------------------------------------------------------------


def raw_load_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows in each raw table."""
    return FD.raw_load_row_counts(Layers(spark, root).raw_tables)


def source_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Staleness grade of each raw feed."""
    return FD.source_freshness(Layers(spark, root).raw_tables)


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How late rows arrive per feed and load day."""
    return FD.late_arrival_report(Layers(spark, root).raw_tables)


def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeated and corrected deliveries per feed."""
    return FD.redelivery_report(Layers(spark, root).raw_tables)


# --- sketches and models ------------------------------------------------------------------


def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Daily active users estimated with distinct-count sketches."""
    return X.approx_daily_active_users(Layers(spark, root).events_pit)


def approx_monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Monthly active users from merged daily sketches."""
    return X.approx_monthly_active_users(Layers(spark, root).events_pit)


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate order amount quantiles per value segment."""
    lay = Layers(spark, root)
    return X.approx_order_value_quantiles(lay.orders_latest, lay.customer_value_metrics)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter products per month by event volume."""
    return X.approx_top_products(Layers(spark, root).bronze_events)


def customer_kmeans_segments(spark: SparkSession, root: str) -> DataFrame:
    """Customer segments learned by clustering recency, frequency and monetary value."""
    from idweave.operators.learning import kmeans_segments
    return kmeans_segments(Layers(spark, root).customer_metrics)


def repeat_purchase_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood of each unified customer ordering again."""
    from idweave.operators.learning import repeat_purchase_propensity as model
    lay = Layers(spark, root)
    return model(lay.orders_latest, lay.events_latest)


# --- scheduled refresh --------------------------------------------------------------------


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replay every successful scheduled refresh; row count of each stored table afterwards."""
    from idweave.plans.refresh import replay_successful_runs
    return replay_successful_runs(spark, root).table_counts()


def refresh_restart_after_failure(spark: SparkSession, root: str) -> DataFrame:
    """Replay every attempt, failed ones stopping after bronze; the final state must match."""
    from idweave.plans.refresh import replay_with_failures
    return replay_with_failures(spark, root).table_counts()


def refresh_test_history(spark: SparkSession, root: str, log_root: str | None = None) -> DataFrame:
    """Data-test results of every successful refresh, and since which one a test has been failing."""
    from idweave.plans.outcomes import replay_outcomes
    return replay_outcomes(spark, root, log_root).results()


def refresh_load_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Which refresh attempt brought each landed file load into the bronze tables."""
    from idweave.plans.loads import replay_loads
    return replay_loads(spark, root).ledger()


def bronze_merge_log(spark: SparkSession, root: str) -> DataFrame:
    """Rows that each successful refresh inserted into the stored bronze events and orders, and rows it replaced."""
    from idweave.plans.loads import replay_merges
    return replay_merges(spark, root).merge_log()


def purge_inactive_customers(spark: SparkSession, root: str, target_root: str | None = None, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Store the raw tables without customers inactive for ``days`` days; rows removed from each."""
    from idweave.plans.purge import purge_inactive
    from idweave.plans.refresh import new_store_root
    return purge_inactive(spark, root, target_root or new_store_root(spark), as_of, days)


#: Views of the reporting layer, over its tables.
REPORTING_VIEWS = {
    "repeat_rate_by_segment": "SELECT value_segment AS segment, CAST(avg(is_repeat_customer) AS DOUBLE) AS repeat_rate"
                              " FROM customer_value_metrics GROUP BY value_segment",
    "cohort_decay": "SELECT cohort_month, month_num, retention_percent FROM cohort_retention ORDER BY cohort_month, month_num",
}


def publish_reporting_layer(spark: SparkSession, root: str, layer_root: str | None = None) -> DataFrame:
    """Publish the main results as lasting tables and views; rows of each, as another session reads them."""
    from idweave.plans.refresh import new_store_root
    from idweave.sources.reporting import ReportingLayer
    lay, target = Layers(spark, root), layer_root or new_store_root(spark)
    retention = cut_lineage(lay.cohort_retention)
    # Sessions of their own, so that the caller's has no names added.
    ReportingLayer(spark.newSession(), target).publish({
        "customer_metrics": lay.customer_metrics, "customer_value_metrics": lay.customer_value_metrics,
        "daily_active_users": A.daily_active_users(lay.events_pit), "cohort_retention": retention,
        "cohort_retention_pivot": C.retention_pivot(retention)}, REPORTING_VIEWS)
    return spark.createDataFrame(ReportingLayer(spark.newSession(), target).row_counts(), "relation_name string, relation_type string, row_count bigint")
