"""Registry of the jobs available from the CLI."""

from fleetpulse.plans.audits.gateways import (
    gateway_flag_audit,
    heartbeat_feed_quality,
    misplaced_gateways,
)
from fleetpulse.plans.audits.labels import measure_label_catalog
from fleetpulse.plans.audits.links import broken_link_audit, position_exclusion_audit
from fleetpulse.plans.audits.reports import (
    report_delivery_audit,
    summary_field_profile,
    summary_validation,
)
from fleetpulse.plans.audits.serials import qr_code_collisions, unregistered_sensors
from fleetpulse.plans.dashboards.connectivity import (
    blind_assets,
    fleet_health_rollup,
    portfolio_scorecard,
    sensor_model_cube,
    silence_age_profile,
    worst_facilities,
)
from fleetpulse.plans.dashboards.lifecycle import (
    acquisition_yield,
    activation_cohorts,
    batch_quality,
    battery_replacement_plan,
    installer_scorecard,
    sensor_survival,
)
from fleetpulse.plans.faults.open_tickets import (
    aged_occurrences,
    occurrence_backlog,
    sensor_occurrences,
)
from fleetpulse.plans.faults.pairs import diagnostic_pairs
from fleetpulse.plans.faults.precursors import reading_before_fault
from fleetpulse.plans.faults.repairs import (
    asset_fault_time,
    occurrence_resolution_times,
    repeat_faults,
)
from fleetpulse.plans.gateways.attribution import (
    gateway_outage_attribution,
    mass_silence_episodes,
    nearest_gateway_outage,
    own_gateway_diagnosis,
)
from fleetpulse.plans.gateways.effects import signal_effects
from fleetpulse.plans.gateways.impact import gateway_outage_impact, gateway_repair_order
from fleetpulse.plans.gateways.radio import (
    gateway_failure_exposure,
    gateway_handovers,
    gateway_load,
    radio_zones,
)
from fleetpulse.plans.gateways.status import (
    facility_gateway_coverage,
    facility_outage_lists,
    gateway_outages,
    gateway_status,
)
from fleetpulse.plans.gateways.uptime import facility_blackouts, gateway_availability
from fleetpulse.plans.loads.history import daily_summary_compaction
from fleetpulse.plans.loads.landing import source_snapshot_load
from fleetpulse.plans.loads.registry import (
    discover_gateway_attributes,
    gateway_registry_upsert,
    load_gateway_export,
    store_gateway_attributes,
)
from fleetpulse.plans.models.battery import battery_life_model
from fleetpulse.plans.models.labels import measure_label_model
from fleetpulse.plans.models.profiles import reading_outliers, sensor_profile_clusters
from fleetpulse.plans.models.silence import silence_risk_model
from fleetpulse.plans.report.backtest import rule_backtest
from fleetpulse.plans.report.health import fleet_health_report, sensor_inventory
from fleetpulse.plans.report.history import (
    diagnosis_history_backfill,
    problem_episode_scorecard,
)
from fleetpulse.plans.report.maintenance import (
    facility_work_orders,
    maintenance_actions,
)
from fleetpulse.plans.report.problem_log import refresh_diagnoses
from fleetpulse.plans.report.publish import (
    bi_extract,
    publish_action_report,
    refresh_fleet_report,
)
from fleetpulse.plans.report.rules import fleet_report_with_rules, problem_stack
from fleetpulse.plans.report.star import load_star_model
from fleetpulse.plans.report.views import (
    company_portfolios,
    live_positions,
    sensor_connectivity,
    sensor_deployment,
    sensor_models,
    summary_readings,
)
from fleetpulse.plans.telemetry.activity import (
    approx_active_sensors,
    chatty_sensors,
    reporting_gaps,
)
from fleetpulse.plans.telemetry.firmware import (
    firmware_adoption,
    firmware_drain_change,
    firmware_history,
)
from fleetpulse.plans.telemetry.readings import (
    approx_reading_quantiles,
    signal_trend,
    temperature_spikes,
)
from fleetpulse.streaming.gateways import stream_gateway_sessions, stream_gateway_status
from fleetpulse.streaming.ingest import stream_summary_ingest
from fleetpulse.streaming.outages import stream_outage_attribution
from fleetpulse.streaming.overheating import stream_overheat_alerts
from fleetpulse.streaming.relays import stream_report_heartbeat_match
from fleetpulse.streaming.signal import stream_facility_signal
from fleetpulse.streaming.summaries import stream_fleet_report, stream_latest_summary

JOBS_BY_CATEGORY = {
    "Report": (
        fleet_health_report,
        sensor_inventory,
        maintenance_actions,
        facility_work_orders,
        bi_extract,
        load_star_model,
        publish_action_report,
        refresh_fleet_report,
        refresh_diagnoses,
        diagnosis_history_backfill,
        problem_stack,
        rule_backtest,
        problem_episode_scorecard,
        fleet_report_with_rules,
        live_positions,
        sensor_connectivity,
        sensor_models,
        sensor_deployment,
        summary_readings,
        company_portfolios,
    ),
    "Loads": (
        daily_summary_compaction,
        source_snapshot_load,
        load_gateway_export,
        discover_gateway_attributes,
        store_gateway_attributes,
        gateway_registry_upsert,
    ),
    "Audits": (
        gateway_flag_audit,
        misplaced_gateways,
        heartbeat_feed_quality,
        measure_label_catalog,
        position_exclusion_audit,
        broken_link_audit,
        summary_validation,
        summary_field_profile,
        report_delivery_audit,
        qr_code_collisions,
        unregistered_sensors,
    ),
    "Dashboards": (
        fleet_health_rollup,
        portfolio_scorecard,
        sensor_model_cube,
        silence_age_profile,
        worst_facilities,
        blind_assets,
        battery_replacement_plan,
        batch_quality,
        installer_scorecard,
        activation_cohorts,
        sensor_survival,
        acquisition_yield,
    ),
    "Gateways": (
        gateway_outage_attribution,
        nearest_gateway_outage,
        own_gateway_diagnosis,
        mass_silence_episodes,
        signal_effects,
        gateway_outage_impact,
        gateway_repair_order,
        gateway_load,
        gateway_handovers,
        radio_zones,
        gateway_failure_exposure,
        gateway_status,
        gateway_outages,
        facility_outage_lists,
        facility_gateway_coverage,
        gateway_availability,
        facility_blackouts,
    ),
    "Telemetry": (
        reporting_gaps,
        approx_active_sensors,
        chatty_sensors,
        firmware_history,
        firmware_adoption,
        firmware_drain_change,
        temperature_spikes,
        signal_trend,
        approx_reading_quantiles,
    ),
    "Faults": (
        aged_occurrences,
        sensor_occurrences,
        occurrence_backlog,
        diagnostic_pairs,
        reading_before_fault,
        occurrence_resolution_times,
        repeat_faults,
        asset_fault_time,
    ),
    "Models": (
        battery_life_model,
        measure_label_model,
        sensor_profile_clusters,
        reading_outliers,
        silence_risk_model,
    ),
    "Streams": (
        stream_gateway_status,
        stream_gateway_sessions,
        stream_summary_ingest,
        stream_outage_attribution,
        stream_overheat_alerts,
        stream_report_heartbeat_match,
        stream_facility_signal,
        stream_latest_summary,
        stream_fleet_report,
    ),
}

JOBS = {job.__name__: job for jobs in JOBS_BY_CATEGORY.values() for job in jobs}
