"""Registry of the jobs, reports and queries that can be run by name."""

from studytrail.plans import ingest
from studytrail.plans.accounts import listings as account_listings
from studytrail.plans.accounts import standards, tree
from studytrail.plans.activity import diagnostics, listings, report
from studytrail.plans.avatars import coverage
from studytrail.plans.dimensions import (
    changes,
    erasure,
    identities,
    integrity,
    legacy,
    quality,
    refresh,
)
from studytrail.plans.engagement import classes, courses, users
from studytrail.plans.estimates import similar_classes, sketches
from studytrail.plans.models import (
    disengagement,
    load_forecast,
    recommendations,
    study_habits,
    unusual_clients,
)
from studytrail.plans.request_log import audits, history, summary
from studytrail.plans.stages import tables
from studytrail.plans.traffic import peaks, usage
from studytrail.streaming import (
    closed_days,
    error_windows,
    last_seen,
    participation,
    request_summary,
    upload_checks,
    user_dumps,
    visits,
)

# Jobs take landing paths and output paths.
JOBS = (
    refresh.refresh_dimensions,
    refresh.nightly_refresh_and_report,
    refresh.describe_snapshots,
    ingest.store_request_dumps,
    ingest.store_dump_lines,
    ingest.store_catalog,
    ingest.store_export,
    legacy.import_feather_archive,
    legacy.import_request_archive,
    summary.update_request_summary,
    summary.update_request_summary_exact,
    summary.withdraw_request_dump,
    erasure.erase_deleted_users,
    account_listings.grading_standards_audit,
    account_listings.account_catalog,
    coverage.photo_folder_inventory,
    request_summary.stream_request_counts,
    request_summary.stream_request_dumps,
    closed_days.stream_closed_day_counts,
    last_seen.stream_last_seen,
    error_windows.stream_error_windows,
    visits.stream_course_visits,
    participation.stream_section_participation,
    user_dumps.stream_user_dump_upserts,
    upload_checks.stream_upload_confirmations,
)

# Daily reports need only the data directory, and are evaluated as of the run date.
DAILY_REPORTS = (classes.inactive_student_alerts, integrity.enrollment_anomalies)

# Queries need only the data directory.
QUERIES = (
    report.student_last_activity,
    report.student_last_activity_by_user,
    listings.enrollment_detail_sorted,
    listings.user_logins_sorted,
    diagnostics.activity_stage_counts,
    diagnostics.namesake_collisions,
    diagnostics.students_missing_from_report,
    diagnostics.section_term_mismatches,
    diagnostics.last_activity_reconciliation,
    quality.dump_quarantine,
    quality.dump_file_accounting,
    quality.dump_column_profile,
    quality.schema_drift_check,
    integrity.dimension_orphan_audit,
    integrity.census_enrollment_anomalies,
    changes.enrollment_snapshot_changes,
    changes.login_snapshot_upsert,
    changes.enrollment_state_history,
    identities.duplicate_identity_clusters,
    history.request_log_compaction,
    history.request_summary_by_term,
    audits.request_dump_audit,
    audits.request_id_conflicts,
    audits.request_day_completeness,
    audits.summary_merge_drift,
    classes.student_course_engagement,
    classes.census_inactive_students,
    classes.instructor_presence,
    classes.unenrolled_course_access,
    classes.course_co_enrollment,
    users.weekly_engagement_drops,
    users.user_activity_streaks,
    users.study_sessions,
    users.rolling_active_users,
    courses.cohort_retention,
    courses.course_daily_trend,
    courses.course_tool_usage,
    peaks.request_bursts,
    peaks.peak_concurrent_sessions,
    usage.route_error_rates,
    usage.usage_cube,
    usage.top_courses_per_account,
    standards.effective_grading_standard,
    standards.grading_standard_adoption,
    standards.grading_scheme_variants,
    standards.grading_scheme_defects,
    tree.account_tree_paths,
    tree.account_activity_rollup,
    coverage.avatar_coverage_by_course,
    coverage.photo_roster_gaps,
    coverage.photo_near_matches,
    coverage.api_call_reliability,
    tables.daily_counts_by_dump,
    tables.section_terms,
    tables.course_standards,
    tables.roster_profiles,
    tables.avatar_options,
    sketches.approx_active_users,
    sketches.approx_request_quantiles,
    sketches.approx_frequent_urls,
    similar_classes.approx_similar_classes,
    disengagement.disengagement_risk,
    study_habits.study_habit_segments,
    load_forecast.course_load_forecast,
    recommendations.course_recommendations,
    unusual_clients.unusual_client_scores,
)
