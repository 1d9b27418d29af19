"""Registry of jobs, keyed by CLI name."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from orderflow.jobs import (
    backfill,
    compaction,
    database_setup,
    publish,
    redrive,
    repair,
    repartition,
    serve,
    state_export,
    system,
)
from orderflow.streaming import (
    archive,
    dashboards,
    enrichment,
    hygiene,
    late_orders,
    leaderboard,
    metrics,
    order_status,
    outbox,
    sessions,
    totals,
)


class Job(NamedTuple):
    """A job definition. ``run(spark, settings)`` returns a started streaming query, a DataFrame or None."""

    run: Callable
    settings: type


JOBS = {
    "publish": Job(publish.publish_outbox, publish.PublishSettings),
    "publish-strict": Job(publish.publish_until_fault, publish.PublishSettings),
    "outbox-relay": Job(outbox.start_outbox_relay, outbox.OutboxRelaySettings),
    "metrics": Job(metrics.start_metrics, metrics.MetricsSettings),
    "enrichment": Job(enrichment.start_enrichment, enrichment.EnrichmentSettings),
    "streams": Job(system.run_streams, system.StreamPairSettings),
    "system": Job(system.run_system, system.SystemSettings),
    "serve": Job(serve.run_query, serve.ServeSettings),
    "backfill-metrics": Job(
        backfill.run_metrics_backfill, backfill.MetricsBackfillSettings
    ),
    "backfill-enrichment": Job(
        backfill.run_enrichment_backfill, backfill.EnrichmentBackfillSettings
    ),
    "merge-totals": Job(backfill.run_merge, backfill.MergeSettings),
    "republish": Job(backfill.run_republication, backfill.RepublishSettings),
    "compact-history": Job(compaction.run_history_compaction, metrics.HistorySettings),
    "compact-topic": Job(
        compaction.run_topic_compaction, compaction.TopicCompactionSettings
    ),
    "fold-history": Job(
        compaction.run_history_fold, compaction.HistoryCompactionSettings
    ),
    "set-up-database": Job(database_setup.set_up_database, metrics.HistorySettings),
    "repair-enriched": Job(repair.repair_enriched_topic, repair.RepairSettings),
    "repartition-topics": Job(
        repartition.repartition_topics, repartition.RepartitionSettings
    ),
    "redrive": Job(redrive.redrive_dead_letters, redrive.RedriveSettings),
    "export-state": Job(state_export.export_state, state_export.StateExportSettings),
    "current-totals": Job(totals.start_current_totals, totals.CurrentTotalsSettings),
    "closed-windows": Job(totals.start_closed_windows, totals.ClosedWindowSettings),
    "sliding-totals": Job(totals.start_sliding_totals, totals.SlidingTotalsSettings),
    "audited-totals": Job(totals.start_audited_totals, totals.AuditedTotalsSettings),
    "late-orders": Job(
        late_orders.start_late_order_capture, late_orders.LateOrderSettings
    ),
    "unpaid-orders": Job(
        enrichment.start_unpaid_orders, enrichment.UnpaidOrderSettings
    ),
    "paid-revenue": Job(enrichment.start_paid_revenue, enrichment.PaidRevenueSettings),
    "order-status": Job(
        order_status.start_order_status, order_status.OrderStatusSettings
    ),
    "dead-letters": Job(hygiene.start_dead_letters, hygiene.DeadLetterSettings),
    "deduplicate": Job(hygiene.start_deduplication, hygiene.DeduplicationSettings),
    "price-check": Job(hygiene.start_price_check, hygiene.PriceCheckSettings),
    "archive": Job(archive.start_archiving, archive.ArchiveSettings),
    "sessions": Job(sessions.start_sessions, sessions.SessionSettings),
    "item-totals": Job(dashboards.start_item_totals, dashboards.ItemTotalsSettings),
    "buyer-estimates": Job(
        dashboards.start_buyer_estimates, dashboards.BuyerEstimateSettings
    ),
    "failure-rates": Job(
        dashboards.start_failure_rates, dashboards.FailureRateSettings
    ),
    "live-leaderboard": Job(
        leaderboard.start_live_leaderboard, leaderboard.LiveLeaderboardSettings
    ),
}
