"""Registry of the loads, streams and jobs available from the CLI, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from mendwork.audits import copies as copy_audits
from mendwork.audits import history as history_audits
from mendwork.audits import statuses as status_audits
from mendwork.audits import tables as table_audits
from mendwork.loads import drills, onboarding, previews, upkeep, validation
from mendwork.loads import jobs as loads
from mendwork.loads.definitions import EQUIPMENT, HISTORY, LOCATIONS, TEXT
from mendwork.models import breakdowns, completion, inflow, topics, trade, work
from mendwork.reports import (
    activity,
    deployment,
    equipment,
    hierarchy,
    history,
    notifications,
    orders,
    refresh,
    tasks,
    text,
    views,
)
from mendwork.streaming.activity import (
    DailyStatusCountStream,
    OrderStartStream,
    StatusBurstStream,
)
from mendwork.streaming.loads import (
    EquipmentStream,
    HistoryStream,
    LocationStream,
    TextStream,
)
from mendwork.streaming.milestones import DeadlineAlertStream, MilestoneStream

LOADS = {
    "equipment": EQUIPMENT,
    "locations": LOCATIONS,
    "history": HISTORY,
    "text": TEXT,
}

STREAMS = {
    stream.name: stream
    for stream in (
        EquipmentStream,
        LocationStream,
        HistoryStream,
        TextStream,
        MilestoneStream,
        DeadlineAlertStream,
        DailyStatusCountStream,
        StatusBurstStream,
        OrderStartStream,
    )
}

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        loads.sync_equipment,
        loads.sync_locations,
        loads.sync_status_history,
        loads.sync_task_text,
        loads.run_all_loads,
        loads.initial_location_load,
        loads.initial_history_load,
        loads.load_then_report,
        loads.upsert_with_null_markers,
        onboarding.onboard_new_sites,
        drills.restart_equipment_load,
        drills.restart_history_load,
        previews.equipment_change_set,
        previews.load_counts_by_site,
        previews.load_freshness,
        upkeep.refresh_milestones,
        upkeep.milestones_from_old_loads,
        upkeep.repair_equipment_target,
        upkeep.repair_history_target,
        upkeep.backfill_history,
        validation.validate_equipment_types,
        views.view_task_detail,
        views.view_tasks,
        views.view_notifications,
        views.view_work_orders,
        views.view_operations,
        views.publish_reporting_views,
        deployment.deploy_catalog_views,
        views.store_task_report_by_site,
        refresh.refresh_task_report,
        tasks.task_stage_board,
        tasks.task_due_dates,
        tasks.task_backlog_rollup,
        tasks.overdue_task_ageing,
        tasks.task_deadline_compliance,
        tasks.daily_task_backlog,
        tasks.task_survival_curve,
        tasks.pending_tasks_with_closed_orders,
        tasks.approx_completion_percentiles,
        text.task_full_text,
        text.search_task_text,
        history.status_periods,
        history.status_transitions,
        history.task_process_variants,
        activity.approx_active_objects,
        activity.approx_history_flooders,
        notifications.notification_stage_board,
        notifications.notification_watchlist,
        notifications.notification_backlog_cube,
        notifications.notification_flow_lead_times,
        notifications.shutdown_work_scope,
        notifications.linked_work_packages,
        notifications.double_reported_faults,
        orders.order_stage_by_site,
        orders.order_work_totals,
        orders.order_schedule_adherence,
        orders.work_centre_daily_load,
        orders.work_centre_peak_crew,
        equipment.equipment_location_periods,
        equipment.notification_equipment_as_of,
        equipment.equipment_failure_intervals,
        equipment.worst_equipment_by_site,
        equipment.breakdowns_after_repair,
        hierarchy.location_tree_rollup,
        hierarchy.equipment_hierarchy,
        hierarchy.assembly_notification_totals,
        copy_audits.reconcile_equipment,
        copy_audits.reconcile_locations,
        copy_audits.reconcile_history,
        copy_audits.equipment_column_changes,
        table_audits.orphan_reference_counts,
        table_audits.object_key_space_losses,
        table_audits.missing_value_profile,
        status_audits.unclassified_statuses,
        status_audits.stages_against_backlog,
        status_audits.status_code_usage,
        status_audits.task_status_mismatches,
        history_audits.history_arrival_delay,
        history_audits.history_sequence_gaps,
        completion.predict_task_completion,
        work.predict_operation_work,
        trade.suggest_task_trade,
        breakdowns.predict_equipment_breakdowns,
        inflow.forecast_site_notifications,
        topics.group_task_topics,
    )
}
