"""Reference SQL for the table-level jobs, written for DuckDB over the raw tables.

Each constant states in plain SQL what one job returns, given views named after the raw tables
(``patient_events``, ``mortality_events``, ``libsvm_lines``, ``holdout_scores``,
``landing_lines``). The tests run them next to the Spark jobs and compare the rows. They are a
specification, not an execution path: the jobs never run this SQL.

All constants share ``_TYPED``, which types the raw tables by the same rules as
``cohortkit.operators.typing`` and derives the cohort, index dates and window features.
"""

from __future__ import annotations


def _window(index_cte: str, suffix: str) -> str:
    return f"""
win{suffix} AS (
  SELECT r.subject_id, r.family, r.code, r.event_date, r.value
  FROM routed r JOIN {index_cte} i ON r.subject_id = i.subject_id
  WHERE r.family IS NOT NULL AND (i.index_date - r.event_date) BETWEEN 1 AND 2000),
feats{suffix} AS (
  SELECT subject_id, family, code AS feature,
         CASE WHEN family = 'lab' THEN avg(value) ELSE CAST(count(*) AS DOUBLE) END AS value
  FROM win{suffix} GROUP BY subject_id, family, code),"""


_TYPED = (
    r"""
WITH ws AS (SELECT ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11) AS w),
ev_raw AS (
  SELECT e.*, trim(e.patient_id, ws.w) AS pid_t, trim(e.value, ws.w) AS val_t,
         regexp_extract(e.timestamp, '^[^ T]*') AS day_text
  FROM patient_events e, ws),
ev_status AS (
  SELECT *,
    CASE WHEN pid_t IS NULL OR pid_t = '' THEN 'missing_subject'
         WHEN event_date IS NULL THEN 'bad_date'
         WHEN num_value IS NULL THEN 'bad_value'
         ELSE 'valid' END AS status
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(day_text, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                AND NOT starts_with(day_text, '0000')
           THEN CAST(try_strptime(day_text, '%Y-%m-%d') AS DATE) END AS event_date,
      CASE WHEN val_t IS NULL OR val_t = '' THEN 0.0
           WHEN regexp_full_match(val_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN CAST(val_t AS DOUBLE) END AS num_value
    FROM ev_raw)),
events AS (
  SELECT patient_id AS subject_id, event_id AS code, event_description AS description,
         event_date, num_value AS value, ingested_at, val_t
  FROM ev_status WHERE status = 'valid'),
oc_status AS (
  SELECT *,
    CASE WHEN pid_t IS NULL OR pid_t = '' THEN 'missing_subject'
         WHEN outcome_date IS NULL THEN 'bad_date' ELSE 'valid' END AS status
  FROM (
    SELECT m.*, trim(m.patient_id, ws.w) AS pid_t,
      CASE WHEN regexp_full_match(regexp_extract(m.timestamp, '^[^ T]*'), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                AND NOT starts_with(m.timestamp, '0000')
           THEN CAST(try_strptime(regexp_extract(m.timestamp, '^[^ T]*'), '%Y-%m-%d') AS DATE) END AS outcome_date,
      CASE WHEN m.label = '1' THEN 1.0 ELSE 0.0 END AS typed_label
    FROM mortality_events m, ws)),
outcomes AS (
  SELECT patient_id AS subject_id, CAST(typed_label AS DOUBLE) AS label, outcome_date
  FROM oc_status WHERE status = 'valid'),
positive AS (SELECT subject_id, outcome_date FROM outcomes WHERE label = 1.0),
first_pos AS (SELECT subject_id, min(outcome_date) AS fp FROM positive GROUP BY subject_id),
outcome_free AS (
  SELECT DISTINCT e.subject_id, CAST(0.0 AS DOUBLE) AS label, CAST(NULL AS DATE) AS outcome_date
  FROM events e WHERE NOT EXISTS (SELECT 1 FROM outcomes o WHERE o.subject_id = e.subject_id)),
cohort AS (SELECT subject_id, label, outcome_date FROM outcomes UNION ALL SELECT * FROM outcome_free),
labels AS (SELECT subject_id, max(label) AS label FROM cohort GROUP BY subject_id),
last_ev AS (SELECT subject_id, max(event_date) AS last_event_date FROM events GROUP BY subject_id),
idx AS (
  SELECT l.subject_id, COALESCE(f.fp, l.last_event_date) AS index_date
  FROM last_ev l LEFT JOIN first_pos f ON l.subject_id = f.subject_id),
idx30 AS (
  SELECT l.subject_id, COALESCE(f.fp - 30, l.last_event_date) AS index_date
  FROM last_ev l LEFT JOIN first_pos f ON l.subject_id = f.subject_id),
routed AS (
  SELECT subject_id, family, code, event_date, CASE WHEN family = 'lab' THEN value END AS value
  FROM (SELECT *, CASE WHEN upper(code) LIKE 'DIAG%' THEN 'diagnosis'
                       WHEN upper(code) LIKE 'DRUG%' THEN 'medication'
                       WHEN upper(code) LIKE 'LAB%' THEN 'lab' END AS family FROM events)),"""
    + _window("idx", "")
    + _window("idx30", "30")
    + """
vocab AS (
  SELECT feature, CAST(row_number() OVER (ORDER BY feature) - 1 AS INTEGER) AS feature_index
  FROM (SELECT DISTINCT feature FROM feats)),
encoded AS (SELECT f.subject_id, v.feature_index, f.value FROM feats f JOIN vocab v ON f.feature = v.feature),
vec_labels AS (SELECT subject_id, label FROM labels WHERE subject_id IN (SELECT subject_id FROM feats))
"""
)


def _q(body: str) -> str:
    return _TYPED + body


LOAD_EVENTS_SQL = _q("SELECT subject_id, code, description, event_date, value FROM events")
LOAD_OUTCOMES_SQL = _q("SELECT subject_id, label, outcome_date FROM outcomes")
QUARANTINE_REPORT_SQL = _q("""
SELECT 'patient_events' AS source, status AS reason, count(*) AS rejected_rows FROM ev_status WHERE status <> 'valid' GROUP BY status
UNION ALL
SELECT 'mortality_events', status, count(*) FROM oc_status WHERE status <> 'valid' GROUP BY status""")
DIAGNOSIS_EVENTS_SQL = _q("SELECT subject_id, event_date, code FROM events WHERE upper(code) LIKE 'DIAG%'")
MEDICATION_EVENTS_SQL = _q("SELECT subject_id, event_date, code FROM events WHERE upper(code) LIKE 'DRUG%'")
LAB_EVENTS_SQL = _q("SELECT subject_id, event_date, code, value FROM events WHERE upper(code) LIKE 'LAB%'")
UNROUTED_EVENTS_SQL = _q("""
SELECT code, count(*) AS event_rows, count(DISTINCT subject_id) AS subjects
FROM routed WHERE family IS NULL GROUP BY code""")
POSITIVE_OUTCOMES_SQL = _q("SELECT subject_id, outcome_date FROM positive")
OUTCOME_FREE_SUBJECTS_SQL = _q("SELECT subject_id, label, outcome_date FROM outcome_free")
COHORT_SQL = _q("SELECT subject_id, label, outcome_date FROM cohort")
LAST_EVENT_DATE_SQL = _q("SELECT subject_id, last_event_date FROM last_ev")
INDEX_DATES_SQL = _q("SELECT subject_id, index_date FROM idx")
GAP_INDEX_DATES_SQL = _q("SELECT subject_id, index_date FROM idx30")
OBSERVATION_WINDOW_SQL = _q("SELECT subject_id, family, code, event_date, value FROM win")
DIAGNOSIS_COUNTS_SQL = _q("SELECT subject_id, feature, value FROM feats WHERE family = 'diagnosis'")
MEDICATION_COUNTS_SQL = _q("SELECT subject_id, feature, value FROM feats WHERE family = 'medication'")
LAB_MEANS_SQL = _q("SELECT subject_id, feature, value FROM feats WHERE family = 'lab'")
ALL_FEATURES_SQL = _q("SELECT subject_id, feature, value FROM feats")
GAP_WINDOW_FEATURES_SQL = _q("SELECT subject_id, feature, value FROM feats30")
FEATURE_VOCABULARY_SQL = _q("SELECT feature, feature_index FROM vocab")
ENCODE_FEATURES_SQL = _q("SELECT subject_id, feature_index, value FROM encoded")
ATTACH_LABELS_SQL = _q("SELECT subject_id, label FROM vec_labels")
SPARSE_VECTORS_SQL = _q("""
SELECT e.subject_id, l.label, CAST((SELECT count(*) FROM vocab) AS INTEGER) AS size,
       list(e.feature_index ORDER BY e.feature_index) AS indices,
       list(e.value ORDER BY e.feature_index) AS "values"
FROM encoded e JOIN vec_labels l ON e.subject_id = l.subject_id
GROUP BY e.subject_id, l.label""")
LABELED_FEATURE_ENTRIES_SQL = _q("""
SELECT e.subject_id, l.label, e.feature_index, e.value
FROM encoded e JOIN vec_labels l ON e.subject_id = l.subject_id""")
SUBJECT_SPLIT_SQL = _q("""
SELECT subject_id, label, bucket, bucket < 7000 AS is_train
FROM (SELECT subject_id, label,
             CAST(('0x' || substr(md5('11:' || subject_id), 1, 8))::BIGINT % 10000 AS INTEGER) AS bucket
      FROM vec_labels)""")
STAGE_COUNTS_SQL = _q("""
SELECT 'diagnosis_rows' AS stage, count(*) AS row_count FROM routed WHERE family = 'diagnosis'
UNION ALL SELECT 'medication_rows', count(*) FROM routed WHERE family = 'medication'
UNION ALL SELECT 'lab_rows', count(*) FROM routed WHERE family = 'lab'
UNION ALL SELECT 'outcome_rows', count(*) FROM outcomes
UNION ALL SELECT 'cohort_rows', count(*) FROM cohort
UNION ALL SELECT 'index_dates', count(*) FROM idx
UNION ALL SELECT 'diagnosis_features', count(*) FROM feats WHERE family = 'diagnosis'
UNION ALL SELECT 'medication_features', count(*) FROM feats WHERE family = 'medication'
UNION ALL SELECT 'lab_features', count(*) FROM feats WHERE family = 'lab'
UNION ALL SELECT 'vocabulary', count(*) FROM vocab
UNION ALL SELECT 'vectors', count(*) FROM vec_labels""")
SUBJECTS_WITHOUT_VECTORS_SQL = _q("""
SELECT l.subject_id, l.label,
       CASE WHEN l.subject_id IN (SELECT subject_id FROM events) THEN 'no_window_features' ELSE 'no_events' END AS reason
FROM labels l WHERE l.subject_id NOT IN (SELECT subject_id FROM feats)""")
LABEL_CONFLICTS_SQL = _q("""
SELECT subject_id, count(*) AS outcome_rows, list_sort(list(DISTINCT label)) AS labels,
       min(outcome_date) AS earliest_date, max(outcome_date) AS latest_date,
       min(CASE WHEN label = 1.0 THEN outcome_date END) AS positive_date
FROM outcomes GROUP BY subject_id HAVING count(*) >= 2""")
WINDOW_EDGE_COUNTS_SQL = _q("""
, d AS (SELECT i.index_date - r.event_date AS d FROM routed r JOIN idx i ON r.subject_id = i.subject_id
        WHERE r.family IS NOT NULL)
SELECT 'after_index' AS position, count(*) FILTER (WHERE d < 0) AS event_rows FROM d
UNION ALL SELECT 'on_index', count(*) FILTER (WHERE d = 0) FROM d
UNION ALL SELECT 'in_window', count(*) FILTER (WHERE d BETWEEN 1 AND 2000) FROM d
UNION ALL SELECT 'before_window', count(*) FILTER (WHERE d > 2000) FROM d
UNION ALL SELECT 'day_2000', count(*) FILTER (WHERE d = 2000) FROM d
UNION ALL SELECT 'day_2001', count(*) FILTER (WHERE d = 2001) FROM d""".lstrip("\n"))
CODE_CASE_VARIANTS_SQL = _q("""
SELECT upper(code) AS upper_code, list_sort(list(DISTINCT code)) AS spellings,
       count(*) AS event_rows, count(DISTINCT subject_id) AS subjects
FROM events GROUP BY upper(code) HAVING count(DISTINCT code) >= 2""")
DUPLICATE_EVENTS_SQL = """
SELECT patient_id, event_id, event_description, timestamp, value,
       count(*) AS copies, count(DISTINCT ingested_at) AS arrivals
FROM patient_events GROUP BY ALL HAVING count(*) >= 2"""
FEATURE_PREVALENCE_SQL = _q("""
SELECT f.feature, v.feature_index, count(*) AS subjects,
       count(*) FILTER (WHERE l.label = 1.0) AS positive_subjects, avg(f.value) AS mean_value
FROM feats f JOIN labels l ON f.subject_id = l.subject_id JOIN vocab v ON f.feature = v.feature
GROUP BY f.feature, v.feature_index""")
SUBJECT_TIMELINES_SQL = _q("""
SELECT e.subject_id, min(e.event_date) AS first_date, max(e.event_date) AS last_date,
       count(*) AS event_rows, count(DISTINCT e.code) AS distinct_codes,
       any_value(i.index_date) AS index_date, any_value(l.label) AS label
FROM events e LEFT JOIN idx i ON e.subject_id = i.subject_id LEFT JOIN labels l ON e.subject_id = l.subject_id
GROUP BY e.subject_id""")
LATE_ARRIVALS_SQL = _q("""
, a AS (SELECT strftime(CAST(timezone('UTC', ingested_at) AS DATE), '%Y-%m') AS arrival_month,
               CAST(timezone('UTC', ingested_at) AS DATE) - event_date AS lateness FROM events)
SELECT arrival_month, count(*) AS event_rows, count(*) FILTER (WHERE lateness > 30) AS late_rows,
       CAST(max(lateness) AS INTEGER) AS max_lateness_days
FROM a GROUP BY arrival_month""".lstrip("\n"))
COHORT_BALANCE_SQL = _q("""
SELECT label, count(*) AS subjects,
       count(*) FILTER (WHERE subject_id IN (SELECT subject_id FROM events)) AS with_events,
       count(*) FILTER (WHERE subject_id IN (SELECT subject_id FROM feats)) AS with_vectors
FROM labels GROUP BY label""")
LAB_CODE_PROFILE_SQL = _q("""
SELECT code, count(*) AS event_rows, count(DISTINCT subject_id) AS subjects,
       count(*) FILTER (WHERE val_t IS NULL OR val_t = '') AS blank_rows,
       min(value) FILTER (WHERE NOT (val_t IS NULL OR val_t = '')) AS min_value,
       max(value) FILTER (WHERE NOT (val_t IS NULL OR val_t = '')) AS max_value,
       avg(value) FILTER (WHERE NOT (val_t IS NULL OR val_t = '')) AS mean_value
FROM events WHERE upper(code) LIKE 'LAB%' GROUP BY code""")

# --- scores --------------------------------------------------------------------------------

_ROC = """
WITH per_score AS (
  SELECT model, score, count(*) FILTER (WHERE label = 1.0) AS pos, count(*) FILTER (WHERE label = 0.0) AS neg
  FROM holdout_scores GROUP BY model, score),
totals AS (SELECT model, sum(pos) AS p, sum(neg) AS n FROM per_score GROUP BY model),
cum AS (
  SELECT s.model, s.score,
         row_number() OVER (PARTITION BY s.model ORDER BY s.score DESC) AS point,
         sum(s.pos) OVER (PARTITION BY s.model ORDER BY s.score DESC) AS cp,
         sum(s.neg) OVER (PARTITION BY s.model ORDER BY s.score DESC) AS cn,
         s.pos, s.neg, t.p, t.n
  FROM per_score s JOIN totals t ON s.model = t.model),
points AS (
  SELECT model, CAST(0 AS BIGINT) AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM totals
  UNION ALL
  SELECT model, point, score, CASE WHEN n = 0 THEN 0.0 ELSE cn / n END, CASE WHEN p = 0 THEN 0.0 ELSE cp / p END FROM cum
  UNION ALL
  SELECT t.model, (SELECT count(*) FROM per_score s WHERE s.model = t.model) + 1, NULL, 1.0, 1.0 FROM totals t)
"""
ROC_CURVE_SQL = _ROC + "SELECT model, point, threshold, fpr, tpr FROM points"
ROC_AUC_SQL = _ROC + """
, seg AS (
  SELECT model, (fpr - lag(fpr) OVER w) * (tpr + lag(tpr) OVER w) / 2 AS area
  FROM points WINDOW w AS (PARTITION BY model ORDER BY point))
SELECT s.model, sum(coalesce(s.area, 0.0)) AS auc, any_value(t.p) AS positives, any_value(t.n) AS negatives
FROM seg s JOIN totals t ON s.model = t.model GROUP BY s.model"""

# --- stored LibSVM lines -------------------------------------------------------------------

_LIBSVM = r"""
WITH toks AS (
  SELECT file_path, line_no, string_split_regex(trim(line), '\s+') AS t FROM libsvm_lines
  WHERE trim(line) <> ''),
vec AS (SELECT file_path, line_no, CAST(t[1] AS DOUBLE) AS label, t[2:] AS entries FROM toks),
ent AS (
  SELECT file_path, line_no, label,
         CAST(split_part(e, ':', 1) AS INTEGER) - 1 AS feature_index,
         CAST(split_part(e, ':', 2) AS DOUBLE) AS value
  FROM (SELECT file_path, line_no, label, unnest(entries) AS e FROM vec)),
n AS (SELECT count(*) AS n FROM vec),
stats AS (
  SELECT feature_index, count(*) FILTER (WHERE value <> 0) AS nonzero_rows,
         sum(value) / any_value(n.n) AS mean,
         CASE WHEN any_value(n.n) <= 1 THEN 0.0 ELSE sqrt(
           (sum((value - sum_v / n.n) ^ 2) + (any_value(n.n) - count(*)) * (any_value(sum_v) / any_value(n.n)) ^ 2)
           / (any_value(n.n) - 1)) END AS std
  FROM (SELECT ent.*, sum(value) OVER (PARTITION BY feature_index) AS sum_v FROM ent) x, n
  GROUP BY feature_index)
"""
LIBSVM_FEATURE_STATS_SQL = _LIBSVM + "SELECT feature_index, nonzero_rows, mean, std FROM stats WHERE nonzero_rows > 0"
TRAIN_TEST_SPLIT_SQL = _LIBSVM + """
SELECT file_path, line_no, bucket, bucket < 7000 AS is_train
FROM (SELECT file_path, line_no,
             CAST(('0x' || substr(md5('11:' || file_path || ':' || CAST(line_no AS VARCHAR)), 1, 8))::BIGINT % 10000 AS INTEGER) AS bucket
      FROM vec)"""

# --- landing files -------------------------------------------------------------------------

CSV_VIEW_NAMES_SQL = r"""
SELECT DISTINCT file_path,
       CASE WHEN regexp_matches(file_path, '(\w+)(\.csv)?$') THEN regexp_extract(file_path, '(\w+)(\.csv)?$', 1)
            ELSE file_path END AS view_name
FROM landing_lines"""

AUC_CAPTIONS_SQL = ROC_AUC_SQL.replace(
    "SELECT s.model, sum(coalesce(s.area, 0.0)) AS auc, any_value(t.p) AS positives, any_value(t.n) AS negatives",
    "SELECT s.model, sum(coalesce(s.area, 0.0)) AS auc, "
    "printf('%s: %.3f', s.model, round(sum(coalesce(s.area, 0.0)), 3)) AS caption",
)

# --- streaming results once the whole table has been consumed ------------------------------

STREAM_LOAD_EVENTS_SQL = _q("SELECT subject_id, code, description, event_date, value, ingested_at FROM events")
STREAM_OUTCOME_UPSERT_SQL = _q("""
SELECT subject_id, max(label) AS label, min(CASE WHEN label = 1.0 THEN outcome_date END) AS outcome_date,
       count(*) AS outcome_rows
FROM outcomes GROUP BY subject_id""")

WINDOW_SENSITIVITY_SQL = _q("""
, before AS (SELECT r.subject_id, r.code, i.index_date - r.event_date AS d
             FROM routed r JOIN idx i ON r.subject_id = i.subject_id
             WHERE r.family IS NOT NULL AND i.index_date - r.event_date >= 1),
w(window_days) AS (VALUES (365), (730), (2000))
SELECT CAST(w.window_days AS INTEGER) AS window_days,
       (SELECT count(*) FROM before b WHERE b.d <= w.window_days) AS in_window_events,
       (SELECT count(*) FROM (SELECT DISTINCT subject_id, code FROM before b WHERE b.d <= w.window_days)) AS feature_rows,
       (SELECT count(DISTINCT subject_id) FROM before b WHERE b.d <= w.window_days) AS vectors
FROM w""".lstrip("\n"))

LABEL_FLIP_AUDIT_SQL = _q("""
SELECT patient_id AS subject_id, max(typed_label) AS label,
       max(CASE WHEN lower(trim(label, (SELECT w FROM ws))) IN ('1', '1.0', 'true', 'y', 'yes') THEN 1.0 ELSE 0.0 END) AS lenient_label,
       list_sort(list(DISTINCT coalesce(label, ''))) AS label_texts
FROM oc_status WHERE status = 'valid'
GROUP BY patient_id
HAVING max(typed_label) <> max(CASE WHEN lower(trim(label, (SELECT w FROM ws))) IN ('1', '1.0', 'true', 'y', 'yes') THEN 1.0 ELSE 0.0 END)""")

# --- change over time ------------------------------------------------------------------------

FEATURE_DRIFT_SQL = _q("""
, seen AS (SELECT DISTINCT subject_id, code, year(event_date) AS y FROM win),
years AS (SELECT y, count(DISTINCT subject_id) AS n FROM seen GROUP BY y)
SELECT f.code AS feature, CAST(t.y AS INTEGER) AS event_year, count(s.subject_id) AS subjects, t.n AS year_subjects,
       count(s.subject_id) / t.n AS prevalence
FROM (SELECT DISTINCT code FROM seen) f CROSS JOIN years t LEFT JOIN seen s ON s.code = f.code AND s.y = t.y
GROUP BY f.code, t.y, t.n""".lstrip("\n"))
SURVIVAL_BY_DIAGNOSIS_SQL = _q("""
, followed AS (
  SELECT r.code, r.subject_id, i.index_date - min(r.event_date) AS d,
         r.subject_id IN (SELECT subject_id FROM positive) AS died
  FROM routed r JOIN idx i ON r.subject_id = i.subject_id
  WHERE r.family = 'diagnosis' GROUP BY r.code, r.subject_id, i.index_date),
deaths AS (SELECT code, d, count(*) AS deaths FROM followed WHERE died AND d >= 0 GROUP BY code, d),
risk AS (SELECT x.code, x.d, x.deaths, count(*) AS at_risk
         FROM deaths x JOIN followed f ON f.code = x.code AND f.d >= x.d GROUP BY x.code, x.d, x.deaths)
SELECT code, CAST(d AS INTEGER) AS day, at_risk, deaths,
       product(1 - deaths / at_risk) OVER (PARTITION BY code ORDER BY d) AS survival
FROM risk""".lstrip("\n"))
MONTHLY_RISK_PANEL_SQL = _q("""
, landmarks AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', (SELECT min(event_date) FROM events)),
                                     (SELECT max(index_date) FROM idx), INTERVAL 1 MONTH)) AS DATE) AS day),
at_risk AS (
  SELECT i.subject_id, l.day,
         CASE WHEN i.index_date - l.day > 30 THEN 0.0
              WHEN i.subject_id IN (SELECT subject_id FROM positive) THEN 1.0 END AS label
  FROM idx i JOIN landmarks l ON l.day < i.index_date)
SELECT r.subject_id, a.day AS landmark_date, CAST(a.label AS DOUBLE) AS label, r.code AS feature,
       CASE WHEN r.family = 'lab' THEN avg(r.value) ELSE CAST(count(*) AS DOUBLE) END AS value
FROM routed r JOIN at_risk a ON r.subject_id = a.subject_id
WHERE r.family IS NOT NULL AND a.label IS NOT NULL AND (a.day - r.event_date) BETWEEN 1 AND 2000
GROUP BY r.subject_id, a.day, a.label, r.family, r.code""".lstrip("\n"))
AUC_SIGNIFICANCE_SQL = """
WITH one AS (SELECT model, patient_id, max({'s': score, 'l': label}) AS x FROM holdout_scores GROUP BY model, patient_id),
used AS (
  SELECT a.model AS model_a, b.model AS model_b, a.x.l AS label, a.x.s AS score_a, b.x.s AS score_b,
         row_number() OVER () AS id
  FROM one a JOIN one b ON a.patient_id = b.patient_id AND a.x.l = b.x.l AND a.model < b.model),
credit AS (
  SELECT u.model_a, u.model_b, u.label, u.id,
         avg(CASE WHEN u.score_a = o.score_a THEN 0.5 WHEN (u.score_a > o.score_a) = (u.label = 1.0) THEN 1.0 ELSE 0.0 END) AS a,
         avg(CASE WHEN u.score_b = o.score_b THEN 0.5 WHEN (u.score_b > o.score_b) = (u.label = 1.0) THEN 1.0 ELSE 0.0 END) AS b
  FROM used u JOIN used o ON u.model_a = o.model_a AND u.model_b = o.model_b AND u.label <> o.label
  GROUP BY u.model_a, u.model_b, u.label, u.id),
tested AS (
  SELECT model_a, model_b, count(*) FILTER (WHERE label = 1.0) AS positives, count(*) FILTER (WHERE label = 0.0) AS negatives,
         avg(a) FILTER (WHERE label = 1.0) AS auc_a, avg(b) FILTER (WHERE label = 1.0) AS auc_b,
         sqrt(var_samp(a - b) FILTER (WHERE label = 1.0) / count(*) FILTER (WHERE label = 1.0)
              + var_samp(a - b) FILTER (WHERE label = 0.0) / count(*) FILTER (WHERE label = 0.0)) AS std_error
  FROM credit GROUP BY model_a, model_b)
SELECT model_a, model_b, positives, negatives, auc_a, auc_b, auc_a - auc_b AS difference, std_error,
       CASE WHEN std_error > 0 THEN (auc_a - auc_b) / std_error END AS z
FROM tested WHERE positives >= 2 AND negatives >= 2"""

READMISSIONS_SQL = _q("""
, days AS (SELECT DISTINCT subject_id, event_date AS d FROM events),
starts AS (SELECT subject_id, d FROM days x WHERE NOT EXISTS (
  SELECT 1 FROM days y WHERE y.subject_id = x.subject_id AND x.d - y.d BETWEEN 1 AND 3)),
placed AS (SELECT e.subject_id, e.event_date, e.code, s.d AS start_date
           FROM events e ASOF JOIN starts s ON e.subject_id = s.subject_id AND e.event_date >= s.d),
episodes AS (
  SELECT p.subject_id, start_date, max(event_date) AS end_date, count(*) AS event_rows, count(DISTINCT code) AS codes, i.index_date
  FROM placed p JOIN idx i ON p.subject_id = i.subject_id WHERE start_date <= i.index_date
  GROUP BY p.subject_id, start_date, i.index_date)
SELECT subject_id, start_date, end_date, event_rows, codes,
       CASE WHEN EXISTS (SELECT 1 FROM episodes n WHERE n.subject_id = e.subject_id AND n.start_date > e.end_date
                         AND n.start_date - e.end_date <= 30) THEN 'readmitted'
            WHEN subject_id IN (SELECT subject_id FROM positive) AND index_date - end_date <= 30 THEN 'died'
            WHEN end_date + 30 > (SELECT max(event_date) FROM events) THEN 'unknown' ELSE 'none' END AS outcome
FROM episodes e""".lstrip("\n"))
