"""Compare every exact query with its reference SQL on the sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from visitflow.delivery import (
    batches,
    delivery_sql,
    export,
    receipts,
    records,
    rehearsals,
)
from visitflow.plans import (
    baskets,
    baskets_sql,
    dashboards,
    drift,
    patients,
    patients_sql,
    prescriptions,
    quality,
    quality_sql,
    regimens,
    repeats,
    repeats_sql,
    sensitivity,
    visit_types,
    visit_types_sql,
)
from visitflow.receiver import loads, monitoring, receiver_sql
from visitflow.streaming import alerts, drug_totals, streaming_sql
from visitflow.streaming import receiver as receiver_stream
from visitflow.streaming import repeats as repeats_stream
from visitflow.streaming import visit_types as visit_streams
from visitflow.warehouse import lines, summaries, visits, warehouse_sql

REFERENCE_SQL = {
    visit_types.visit_type_daily: visit_types_sql.VISIT_TYPE_DAILY,
    repeats.remed_summary: repeats_sql.REMED_SUMMARY,
    rehearsals.visit_type_sync: visit_types_sql.VISIT_TYPE_DAILY,
    rehearsals.remed_summary_sync: repeats_sql.REMED_SUMMARY,
    rehearsals.startup_sync_run: delivery_sql.JOB_OUTCOMES,
    rehearsals.remed_by_facility_sync: repeats_sql.REMED_BY_FACILITY,
    rehearsals.custom_query_sync: delivery_sql.TELEMEDICINE_RECORDS,
    rehearsals.resend_differences: receiver_sql.CORRECTIONS,
    rehearsals.dry_run_payloads: delivery_sql.DRY_RUN_PAYLOADS,
    records.normalize_report_rows: delivery_sql.NORMALIZED_REPORT_ROWS,
    batches.encode_batch_payloads: delivery_sql.BATCH_PAYLOADS,
    rehearsals.resume_batch_delivery: delivery_sql.DELIVERED_BATCH_TOTALS,
    export.export_json_lines: delivery_sql.JSON_LINES,
    receipts.decode_receipts: delivery_sql.DECODED_RECEIPTS,
    receipts.delivery_outcomes: delivery_sql.DELIVERY_OUTCOMES,
    receipts.missed_sync_slots: delivery_sql.MISSED_SYNC_SLOTS,
    loads.receive_visit_types: receiver_sql.RECEIVED_VISIT_TYPES,
    loads.receive_both_reports: receiver_sql.BOTH_REPORTS,
    loads.validate_payload_records: receiver_sql.RECORD_VERDICTS,
    loads.restatement_history: receiver_sql.RESTATEMENT_HISTORY,
    monitoring.request_verdicts: receiver_sql.REQUEST_VERDICTS,
    monitoring.reconcile_received_counts: receiver_sql.RECONCILED_COUNTS,
    monitoring.missing_report_days: receiver_sql.MISSING_REPORT_DAYS,
    monitoring.received_count_anomalies: receiver_sql.RECEIVED_COUNT_ANOMALIES,
    summaries.visit_type_refresh: warehouse_sql.REFRESHED_VISIT_TYPES,
    summaries.remed_summary_refresh: warehouse_sql.REFRESHED_REMED_SUMMARY,
    summaries.remed_history_backfill: repeats_sql.REPEAT_SERIES,
    summaries.replace_by_key: warehouse_sql.MERGED_BATCHES,
    visits.apply_visit_edits: warehouse_sql.CURRENT_VISITS,
    visits.visit_summary_table: warehouse_sql.VISIT_SUMMARY,
    lines.land_item_lines: warehouse_sql.LANDING_ACCOUNT,
    visit_types.typed_visits: visit_types_sql.TYPED_VISITS,
    visit_types.visit_code_usage: visit_types_sql.VISIT_CODE_USAGE,
    dashboards.visit_type_area_rollup: visit_types_sql.VISIT_TYPE_AREA_ROLLUP,
    dashboards.telemedicine_trend: visit_types_sql.TELEMEDICINE_TREND,
    dashboards.telemedicine_ranking: visit_types_sql.TELEMEDICINE_RANKING,
    dashboards.facility_network_totals: visit_types_sql.FACILITY_NETWORK_TOTALS,
    baskets.drug_baskets: baskets_sql.DRUG_BASKETS,
    baskets.diagnosis_sets: baskets_sql.DIAGNOSIS_SETS,
    baskets.lookback_candidates: baskets_sql.LOOKBACK_CANDIDATES,
    baskets.prior_visits: baskets_sql.PRIOR_VISITS,
    repeats.cohort_visits: repeats_sql.COHORT_VISITS,
    repeats.repeat_visits: repeats_sql.REPEAT_VISITS,
    repeats.remed_by_facility: repeats_sql.REMED_BY_FACILITY,
    repeats.remed_by_visit_type: repeats_sql.REMED_BY_VISIT_TYPE,
    sensitivity.remed_criteria_funnel: repeats_sql.REMED_CRITERIA_FUNNEL,
    sensitivity.remed_gap_sweep: repeats_sql.REMED_GAP_SWEEP,
    sensitivity.remed_code_cleanup: repeats_sql.REMED_CODE_CLEANUP,
    sensitivity.remed_copy_impact: repeats_sql.REMED_COPY_IMPACT,
    drift.remed_late_row_drift: repeats_sql.REMED_LATE_ROW_DRIFT,
    regimens.basket_changes: repeats_sql.BASKET_CHANGES,
    regimens.top_repeated_regimens: repeats_sql.TOP_REPEATED_REGIMENS,
    regimens.refills_due: repeats_sql.REFILLS_DUE,
    regimens.repeat_chains: repeats_sql.REPEAT_CHAINS,
    prescriptions.frequent_drug_sets: baskets_sql.FREQUENT_DRUG_SETS,
    prescriptions.approx_refill_gap_quantiles: baskets_sql.REFILL_GAP_QUANTILES,
    patients.daily_distinct_patients: patients_sql.DAILY_DISTINCT_PATIENTS,
    patients.chronic_patient_register: patients_sql.CHRONIC_PATIENT_REGISTER,
    patients.entangled_patient_numbers: patients_sql.ENTANGLED_PATIENT_NUMBERS,
    quality.late_arrival_profile: quality_sql.LATE_ARRIVAL_PROFILE,
    quality.source_quality_audit: quality_sql.SOURCE_QUALITY_AUDIT,
    visit_streams.stream_visit_type_counts: visit_types_sql.VISIT_TYPE_DAILY,
    visit_streams.stream_edited_visit_counts: streaming_sql.EDITED_VISIT_COUNTS,
    repeats_stream.stream_remed_summary: repeats_sql.REMED_SUMMARY,
    receiver_stream.stream_receive_visit_types: receiver_sql.RECEIVED_VISIT_TYPES_WITH_TALLY,
    drug_totals.stream_drug_totals: streaming_sql.DRUG_TOTALS,
    alerts.stream_uncoded_visits: streaming_sql.UNCODED_VISITS,
    alerts.stream_delivery_outages: streaming_sql.DELIVERY_OUTAGES,
}


@pytest.fixture(scope="module")
def results(request, spark, sample, awkward, empty):
    """Yield futures for the selected queries, run concurrently because small jobs mostly wait."""

    def run_query(query, source_dir):
        return query(spark, source_dir).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(spark.sparkContext.defaultParallelism)
    yield {
        (query, source_dir): pool.submit(run_query, query, source_dir)
        for query in (item.callspec.params["query"] for item in selected_tests)
        for source_dir in (sample, awkward, empty)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_result_matches_sql(results, query, sample, awkward, empty):
    for source_dir in (sample, awkward, empty):
        result = results[query, source_dir].result()
        assert_matches_sql(result, source_dir, REFERENCE_SQL[query])
        assert result.num_rows > 0 or source_dir == empty
