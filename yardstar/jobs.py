"""Catalogue of the warehouse jobs by name, for the command line."""

from __future__ import annotations

from yardstar.plans import (dimensions, finance, fleet, history, incremental, load, markov, models,
                            parties, quality, rebalancing, sketches, staging, star_jobs)
from yardstar.streaming import rentals as streams

JOBS = {
    # staging
    "stage_feeds": staging.stage_feeds,
    "stage_customers": staging.stage_customers,
    "stage_drivers": staging.stage_drivers,
    "stage_yards": staging.stage_yards,
    "stage_spaces": staging.stage_spaces,
    "stage_vehicle_classes": staging.stage_vehicle_classes,
    "stage_vehicles": staging.stage_vehicles,
    "stage_reservations": staging.stage_reservations,
    "stage_rentals": staging.stage_rentals,
    "stage_invoices": staging.stage_invoices,
    "stage_maintenance": staging.stage_maintenance,
    "stage_photos": staging.stage_photos,
    "stage_accessories": staging.stage_accessories,
    "stage_vehicle_accessories": staging.stage_vehicle_accessories,
    # quality
    "check_required_columns": quality.check_required_columns,
    "check_unique_keys": quality.check_unique_keys,
    "check_foreign_keys": quality.check_foreign_keys,
    "check_domains": quality.check_domains,
    "check_positive_rates": quality.check_positive_rates,
    "check_time_order": quality.check_time_order,
    "check_type_bounds": quality.check_type_bounds,
    "cross_company_id_collisions": quality.cross_company_id_collisions,
    "feed_duplicate_rows": quality.feed_duplicate_rows,
    "late_arriving_rows": quality.late_arriving_rows,
    "data_quality_summary": quality.data_quality_summary,
    "quarantine_invalid_rentals": quality.quarantine_invalid_rentals,
    # star schema, loads and reports
    "dim_customer": star_jobs.build_dim_customer,
    "dim_driver": star_jobs.build_dim_driver,
    "dim_yard": star_jobs.build_dim_yard,
    "dim_vehicle": star_jobs.build_dim_vehicle,
    "holiday_calendar": dimensions.holiday_calendar,
    "fact_rental": star_jobs.build_fact_rental,
    "fact_reservation": star_jobs.build_fact_reservation,
    "fact_yard_movement": star_jobs.build_fact_yard_movement,
    "fact_load_rejects": star_jobs.fact_load_rejects,
    "report_yard_control": star_jobs.yard_control,
    "report_active_rentals": star_jobs.active_rentals,
    "report_reservations": star_jobs.active_reservations,
    "report_class_popularity": star_jobs.class_popularity,
    "yard_transition_matrix": star_jobs.transition_matrix,
    "warehouse_full_load": load.warehouse_full_load,
    "publish_reports": load.publish_reports,
    "rerun_unchanged_load": load.rerun_unchanged_load,
    "warehouse_incremental_load": incremental.warehouse_incremental_load,
    "restart_after_stop": incremental.restart_after_stop,
    # history
    "class_rate_history": history.class_rate_history,
    "unify_customers": parties.unify_customers,
    "customer_history_scd2": history.customer_history_scd2,
    "upsert_customer_dimension": history.upsert_customer_dimension,
    "surrogate_key_stability": history.surrogate_key_stability,
    # analytics
    "transition_matrix_by_month": fleet.transition_matrix_by_month,
    "multi_step_yard_distribution": markov.multi_step_yard_distribution,
    "stationary_yard_distribution": markov.stationary_yard_distribution,
    "yard_net_flow_daily": fleet.yard_net_flow_daily,
    "current_yard_occupancy": fleet.current_yard_occupancy,
    "unrecorded_vehicle_transfers": fleet.unrecorded_vehicle_transfers,
    "vehicle_idle_gaps": fleet.vehicle_idle_gaps,
    "overlapping_vehicle_rentals": fleet.overlapping_vehicle_rentals,
    "fleet_utilization_monthly": fleet.fleet_utilization_monthly,
    "overdue_open_rentals": fleet.overdue_open_rentals,
    "late_return_rate_by_class": fleet.late_return_rate_by_class,
    "expired_license_rentals": fleet.expired_license_rentals,
    "reservation_conversion": fleet.reservation_conversion,
    "yard_company_share": fleet.yard_company_share,
    "damage_attribution": fleet.damage_attribution,
    "photo_coverage_of_rentals": fleet.photo_coverage_of_rentals,
    "revenue_by_month_company_class": finance.revenue_by_month_company_class,
    "invoice_reconciliation": finance.invoice_reconciliation,
    "receivables_aging": finance.receivables_aging,
    "maintenance_cost_by_class": finance.maintenance_cost_by_class,
    "top_customers_by_revenue": finance.top_customers_by_revenue,
    "customer_rfm": finance.customer_rfm,
    "rental_price_check": finance.rental_price_check,
    "accessory_revenue_by_class": finance.accessory_revenue_by_class,
    "fleet_rebalancing_plan": rebalancing.fleet_rebalancing_plan,
    "class_availability_outlook": fleet.class_availability_outlook,
    "approx_distinct_customers_by_yard": sketches.approx_distinct_customers_by_yard,
    "approx_rental_duration_quantiles": sketches.approx_rental_duration_quantiles,
    "approx_top_routes": sketches.approx_top_routes,
    "late_return_risk_model": models.late_return_risk_model,
    "rental_demand_forecast": models.rental_demand_forecast,
    "return_yard_prediction": models.return_yard_prediction,
    "customer_segments": models.customer_segments,
    # streaming
    "stream_open_rentals_by_yard": streams.stream_open_rentals_by_yard,
    "stream_yard_movement_counts": streams.stream_yard_movement_counts,
    "stream_feed_dedup": streams.stream_feed_dedup,
}
