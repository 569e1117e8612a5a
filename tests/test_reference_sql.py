"""Each table-level job against its reference SQL, on the regular and the odd tables."""

import os

import pytest

from cohortkit.plans import catalog as c
from cohortkit.plans import reference_sql as rs

from conftest import data_root
from helpers import assert_same_rows, duck_rows, rows_of

CASES = [
    ("load_events", c.load_events, rs.LOAD_EVENTS_SQL),
    ("load_outcomes", c.load_outcomes, rs.LOAD_OUTCOMES_SQL),
    ("quarantine_report", c.quarantine_report, rs.QUARANTINE_REPORT_SQL),
    ("diagnosis_events", c.diagnosis_events, rs.DIAGNOSIS_EVENTS_SQL),
    ("medication_events", c.medication_events, rs.MEDICATION_EVENTS_SQL),
    ("lab_events", c.lab_events, rs.LAB_EVENTS_SQL),
    ("unrouted_events", c.unrouted_events, rs.UNROUTED_EVENTS_SQL),
    ("positive_outcomes", c.positive_outcomes, rs.POSITIVE_OUTCOMES_SQL),
    ("outcome_free_subjects", c.outcome_free_subjects, rs.OUTCOME_FREE_SUBJECTS_SQL),
    ("cohort", c.cohort, rs.COHORT_SQL),
    ("last_event_date", c.last_event_date, rs.LAST_EVENT_DATE_SQL),
    ("index_dates", c.index_dates, rs.INDEX_DATES_SQL),
    ("gap_index_dates", c.gap_index_dates, rs.GAP_INDEX_DATES_SQL),
    ("observation_window", c.observation_window, rs.OBSERVATION_WINDOW_SQL),
    ("diagnosis_counts", c.diagnosis_counts, rs.DIAGNOSIS_COUNTS_SQL),
    ("medication_counts", c.medication_counts, rs.MEDICATION_COUNTS_SQL),
    ("lab_means", c.lab_means, rs.LAB_MEANS_SQL),
    ("all_features", c.all_features, rs.ALL_FEATURES_SQL),
    ("gap_window_features", c.gap_window_features, rs.GAP_WINDOW_FEATURES_SQL),
    ("feature_vocabulary", c.feature_vocabulary, rs.FEATURE_VOCABULARY_SQL),
    ("encode_features", c.encode_features, rs.ENCODE_FEATURES_SQL),
    ("attach_labels", c.attach_labels, rs.ATTACH_LABELS_SQL),
    ("sparse_vectors", c.sparse_vectors, rs.SPARSE_VECTORS_SQL),
    ("build_features", c.build_features, rs.SPARSE_VECTORS_SQL),
    ("labeled_feature_entries", c.labeled_feature_entries, rs.LABELED_FEATURE_ENTRIES_SQL),
    ("subject_split", c.subject_split, rs.SUBJECT_SPLIT_SQL),
    ("stage_counts", c.stage_counts, rs.STAGE_COUNTS_SQL),
    ("subjects_without_vectors", c.subjects_without_vectors, rs.SUBJECTS_WITHOUT_VECTORS_SQL),
    ("label_conflicts", c.label_conflicts, rs.LABEL_CONFLICTS_SQL),
    ("window_edge_counts", c.window_edge_counts, rs.WINDOW_EDGE_COUNTS_SQL),
    ("code_case_variants", c.code_case_variants, rs.CODE_CASE_VARIANTS_SQL),
    ("duplicate_events", c.duplicate_events, rs.DUPLICATE_EVENTS_SQL),
    ("feature_prevalence", c.feature_prevalence, rs.FEATURE_PREVALENCE_SQL),
    ("subject_timelines", c.subject_timelines, rs.SUBJECT_TIMELINES_SQL),
    ("late_arrivals", c.late_arrivals, rs.LATE_ARRIVALS_SQL),
    ("cohort_balance", c.cohort_balance, rs.COHORT_BALANCE_SQL),
    ("lab_code_profile", c.lab_code_profile, rs.LAB_CODE_PROFILE_SQL),
    ("libsvm_feature_stats", c.libsvm_feature_stats, rs.LIBSVM_FEATURE_STATS_SQL),
    ("train_test_split", c.train_test_split, rs.TRAIN_TEST_SPLIT_SQL),
    ("roc_curve", c.roc_curve, rs.ROC_CURVE_SQL),
    ("roc_auc", c.roc_auc, rs.ROC_AUC_SQL),
    ("auc_captions", c.auc_captions, rs.AUC_CAPTIONS_SQL),
    ("csv_view_names", c.csv_view_names, rs.CSV_VIEW_NAMES_SQL),
    ("window_sensitivity", c.window_sensitivity, rs.WINDOW_SENSITIVITY_SQL),
    ("label_flip_audit", c.label_flip_audit, rs.LABEL_FLIP_AUDIT_SQL),
    ("feature_drift", c.feature_drift, rs.FEATURE_DRIFT_SQL),
    ("survival_by_diagnosis", c.survival_by_diagnosis, rs.SURVIVAL_BY_DIAGNOSIS_SQL),
    ("monthly_risk_panel", c.monthly_risk_panel, rs.MONTHLY_RISK_PANEL_SQL),
    ("readmissions", c.readmissions, rs.READMISSIONS_SQL),
    ("auc_significance", c.auc_significance, rs.AUC_SIGNIFICANCE_SQL),
]


def _dirs():
    root = os.environ.get("TEST_DATA_DIR", "").rstrip("/")
    out = ["sf0.01"]
    if root and os.path.isdir(os.path.join(os.path.dirname(root) if not os.path.isdir(f"{root}/odd") else root, "odd")):
        out.append("odd")
    return out


def _resolve(name: str) -> str:
    root = data_root()
    if name == "odd":
        return f"{root}/odd" if os.path.isdir(f"{root}/odd") else f"{os.path.dirname(root)}/odd"
    return f"{root}/{name}"


@pytest.mark.parametrize("folder", _dirs())
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c_[0] for c_ in CASES])
def test_job_matches_reference_sql(spark, folder, name, job, sql):
    data_dir = _resolve(folder)
    assert_same_rows(rows_of(job(spark, data_dir)), duck_rows(data_dir, sql), f"{name}@{folder}")


def test_window_sensitivity_agrees_with_the_build(spark, sf001):
    rows = {r.window_days: r for r in c.window_sensitivity(spark, sf001).collect()}
    assert set(rows) == {365, 730, 2000}
    assert rows[2000].feature_rows == c.all_features(spark, sf001).count()
    assert rows[2000].vectors == c.sparse_vectors(spark, sf001).count()
    assert rows[365].feature_rows <= rows[730].feature_rows <= rows[2000].feature_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_binned_area_is_close_to_the_exact_area(spark, folder):
    data_dir = _resolve(folder)
    exact = {r.model: r for r in c.roc_auc(spark, data_dir).collect()}
    binned = {r.model: r for r in c.binned_roc_auc(spark, data_dir).collect()}
    assert set(exact) == set(binned)
    for model, e in exact.items():
        b = binned[model]
        assert abs(b.auc - e.auc) <= 0.01 and 0.0 <= b.auc <= 1.0
        assert (b.positives, b.negatives) == (e.positives, e.negatives)
