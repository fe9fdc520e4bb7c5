"""Query name -> library job (spark, source_dir), for tests that compare with reference SQL."""

from starmart.plans import (
    audits,
    feed,
    hiring,
    identity,
    incremental,
    people,
    postings_analytics as pa,
    reports,
    warehouse,
    warehouse_analytics as wa,
)

JOBS = {
    "warehouse_full_refresh": warehouse.warehouse_full_refresh,
    "stage_applications": warehouse.staged_applications,
    "dim_key_maps": warehouse.dim_key_maps,
    "report_company_activity": reports.report_company_activity,
    "report_daily_applications": reports.report_daily_applications,
    "report_sector_applications": reports.report_sector_applications,
    "report_age_bands": reports.report_age_bands,
    "report_title_applications": reports.report_title_applications,
    "report_company_daily_jobs": reports.report_company_daily_jobs,
    "skills_demand": pa.skills_demand_report,
    "benefits_frequency": pa.benefits_frequency_report,
    "skill_cooccurrence": pa.skill_cooccurrence_report,
    "title_variants": pa.title_variants_report,
    "company_spelling_variants": pa.company_spelling_variants_report,
    "repeated_postings": pa.repeated_postings_report,
    "distinct_postings": pa.distinct_postings_table,
    "profile_column_stats": pa.profile_column_stats_report,
    "repeat_applicants": pa.repeat_applicants_report,
    "advert_first_last_application": pa.advert_first_last_application_report,
    "epoch_text_to_day": pa.epoch_text_days,
    "company_natural_keys": pa.company_natural_keys_table,
    "flatten_adverts": pa.flatten_adverts_table,
    "explode_applicants": pa.explode_applicants_table,
    "top_titles_per_sector": wa.top_titles_per_sector_report,
    "applications_monthly_rollup": wa.applications_monthly_rollup_report,
    "sector_status_pivot": wa.sector_status_pivot_report,
    "time_to_apply_stats": wa.time_to_apply_stats_report,
    "applications_outside_active_window": wa.applications_outside_active_window_report,
    "applicant_age_stats": wa.applicant_age_stats_report,
    "company_kpis": wa.company_kpis_report,
    "advert_popularity_rank": wa.advert_popularity_rank_report,
    "daily_applications_running_total": wa.daily_applications_running_total_report,
    "applications_7day_moving_avg": wa.applications_7day_moving_avg_report,
    "company_month_over_month": wa.company_month_over_month_report,
    "active_adverts_per_day": wa.active_adverts_per_day_report,
    "check_foreign_keys": audits.check_foreign_keys_report,
    "register_report_views": reports.publish_report_views,
    "company_identity_components": identity.company_identity_components,
    "export_partitioned_fact": wa.export_partitioned_fact_job,
    "check_key_uniqueness": audits.check_key_uniqueness_report,
    "assign_surrogate_keys": warehouse.surrogate_key_summary,
    "incremental_fact_append": incremental.incremental_fact_append,
    "checksum_collisions": audits.checksum_collisions_report,
    "advert_versions": audits.advert_versions_report,
    "dropped_applications_audit": audits.dropped_applications_report,
    "unknown_day_applications": audits.unknown_day_applications_report,
    "top_skills_per_sector": pa.top_skills_per_sector_report,
    "adverts_published_monthly": wa.adverts_published_monthly_report,
    "applications_by_weekday": wa.applications_by_weekday_report,
    "advert_application_histogram": wa.advert_application_histogram_report,
    "city_applications": wa.city_applications_report,
    "feed_dedup_deliveries": feed.feed_dedup_deliveries,
    "advert_state_as_of": feed.advert_state_as_of,
    "advert_status_transitions": feed.advert_status_transitions,
    "advert_status_history_scd2": feed.advert_status_history_scd2,
    "vacancy_spells": hiring.vacancy_spells_report,
    "employer_retention_cohorts": hiring.employer_retention_report,
    "advert_status_at_application": hiring.status_at_application_report,
    "advert_survival_by_sector": hiring.advert_survival_report,
    "application_sessions": people.application_sessions_report,
    "advert_reload_diff": hiring.advert_reload_report,
}
