"""Registry of jobs that run on a directory of input tables, each called as `job(spark, data_dir)`."""

from fleet_alarms.plans.diagnosis.cascades import alarm_cascade_roots
from fleet_alarms.plans.diagnosis.context import episode_clear_times, episode_lead_up
from fleet_alarms.plans.diagnosis.incidents import alarm_incidents, frequent_alarm_sets
from fleet_alarms.plans.diagnosis.nuisance import alert_throttling, chattering_alarms
from fleet_alarms.plans.diagnosis.pairs import (
    alarm_followers,
    alarm_overlaps,
    alarm_root_cause_rank,
)
from fleet_alarms.plans.diagnosis.sequences import frequent_alarm_sequences
from fleet_alarms.plans.ingest.exports import (
    coerce_columns,
    coerce_number_columns,
    coerce_time_columns,
    render_columns,
)
from fleet_alarms.plans.ingest.feed import decode_telemetry, feed_field_census
from fleet_alarms.plans.ingest.recovery import quarantine_recovery
from fleet_alarms.plans.ingest.resends import telemetry_dedup
from fleet_alarms.plans.ingest.validation import (
    active_alarms,
    alarm_records,
    plausible_time,
    require_vehicle,
    telemetry_validation,
)
from fleet_alarms.plans.learning.anomalies import unusual_vehicle_days
from fleet_alarms.plans.learning.episode_forecasts import (
    long_episode_prediction,
    next_alarm_prediction,
)
from fleet_alarms.plans.learning.profiles import (
    similar_vehicles,
    vehicle_fault_clusters,
)
from fleet_alarms.plans.learning.repair_risk import repair_risk_prediction
from fleet_alarms.plans.loads.archive import archive_audit, archive_compaction
from fleet_alarms.plans.loads.incremental import incremental_episode_merge
from fleet_alarms.plans.loads.warm_start import warm_start_tracking
from fleet_alarms.plans.quality.clocks import clock_offset_repair
from fleet_alarms.plans.quality.flags import flag_quality_profile, stuck_flags
from fleet_alarms.plans.quality.gaps import gap_sensitivity, learned_episode_gaps
from fleet_alarms.plans.quality.lateness import (
    approx_arrival_delay,
    arrival_order_drift,
    late_record_profile,
    live_replay_drift,
)
from fleet_alarms.plans.quality.odometer import odometer_faults, start_mileage_repair
from fleet_alarms.plans.quality.shared_vins import shared_vin_tracks
from fleet_alarms.plans.reliability.recurrence import (
    alarm_recurrence,
    recurrence_survival,
)
from fleet_alarms.plans.reliability.repairs import repair_effect, service_cases
from fleet_alarms.plans.reliability.weibull import recurrence_weibull_fit
from fleet_alarms.plans.reports.durations import (
    approx_duration_quantiles,
    longest_episodes,
    subsystem_rollup,
)
from fleet_alarms.plans.reports.publication import production_report_run
from fleet_alarms.plans.reports.timeline import (
    alarm_surges,
    approx_affected_vehicles,
    daily_alarm_summary,
    fleet_alarm_concurrency,
)
from fleet_alarms.plans.reports.trips import reporting_sessions
from fleet_alarms.plans.reports.vehicles import (
    battery_lot_outliers,
    mileage_band_alarms,
    model_alarm_rates,
    vehicle_alarm_scorecard,
)
from fleet_alarms.plans.tracking.changes import (
    arrival_order_updates,
    closed_episode_log,
    cross_alarm_closes,
    emitting_records,
    episode_opens,
    episode_rollovers,
    episode_updates,
    idle_timeouts,
    update_bundles,
)
from fleet_alarms.plans.tracking.episodes import (
    alarm_episodes,
    alarm_hits,
    arrival_order_episodes,
    episode_durations,
    latest_episodes,
    open_episode_snapshots,
)
from fleet_alarms.plans.tracking.other_inputs import (
    feed_updates,
    threshold_alarm_episodes,
)
from fleet_alarms.streaming.alerts import (
    stream_long_episode_alerts,
    stream_open_alerts,
    stream_silent_vehicles,
    stream_thermal_escalation,
)
from fleet_alarms.streaming.dashboards import (
    approx_noisiest_sources,
    stream_alarm_windows,
    stream_vehicle_status,
)
from fleet_alarms.streaming.episodes import (
    episode_table_upsert,
    stream_event_time_tracking,
    stream_finished_episodes,
)
from fleet_alarms.streaming.ingest import feed_ingest, stream_resend_filter
from fleet_alarms.streaming.sinks import update_sink
from fleet_alarms.streaming.tracking import (
    live_alarm_tracking,
    quiet_feed_timeouts,
    resumable_tracking,
    socket_feed_tracking,
    vendor_alarm_tracking,
)

__all__ = sorted(name for name in dir() if not name.startswith("_"))
