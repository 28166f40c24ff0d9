"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a complete query over the source tables registered as views
under their own names. Tests run them in DuckDB and compare with the Spark
jobs. The shared common table expressions build the cohort the same way the
operators do: repeated admissions once, adults with a stay over a midnight.
"""

from __future__ import annotations

# Cohort, labels and splits as common table expressions.
COHORT_CTES = """
adm AS (SELECT DISTINCT * FROM admissions),
idx AS (
  SELECT a.subject_id, a.hadm_id, a.admittime, a.dischtime, a.deathtime, a.dischtime AS index_time,
         CAST(year(a.admittime) AS INTEGER) AS admityear,
         CAST(date_diff('day', CAST(a.admittime AS DATE), CAST(a.dischtime AS DATE)) AS INTEGER) AS duration_days,
         CAST(p.anchor_age + year(a.admittime) - p.anchor_year AS INTEGER) AS age,
         p.gender, p.anchor_age, p.anchor_year, p.dod, a.admission_type, a.admission_location,
         a.discharge_location, a.insurance, a.marital_status, a.race, a.hospital_expire_flag
  FROM adm a JOIN patients p USING (subject_id)
  WHERE p.anchor_age + year(a.admittime) - p.anchor_year >= 18
    AND date_diff('day', CAST(a.admittime AS DATE), CAST(a.dischtime AS DATE)) >= 1
),
nxt AS (
  SELECT hadm_id, subject_id, dischtime,
         lead(admittime) OVER (PARTITION BY subject_id ORDER BY admittime, hadm_id) AS next_admittime
  FROM idx
),
nxt_gap AS (
  SELECT hadm_id, subject_id, next_admittime,
         date_diff('second', dischtime, next_admittime) / 86400.0 AS days_to_next_admission
  FROM nxt
),
readm AS (
  SELECT hadm_id,
         CASE WHEN days_to_next_admission > 0 AND days_to_next_admission <= 30
              THEN days_to_next_admission ELSE 30.0 END AS readmission_time_days,
         CASE WHEN days_to_next_admission > 0 AND days_to_next_admission <= 30 THEN 1 ELSE 0 END
           AS readmission_event_30d
  FROM nxt_gap
),
mort_d AS (
  SELECT hadm_id, dod, date_diff('second', dischtime, CAST(dod AS TIMESTAMP)) / 86400.0 AS d FROM idx
),
mort AS (
  SELECT hadm_id,
         CASE WHEN d > 0 AND d <= 365 THEN d ELSE 365.0 END AS mortality_time_days,
         CASE WHEN d > 0 AND d <= 365 THEN d ELSE 365.0 END / 30.4375 AS mortality_time_months,
         CASE WHEN d > 0 AND d <= 365 THEN 1 ELSE 0 END AS mortality_event_12m,
         CASE WHEN dod IS NOT NULL AND d <= 0 THEN 1 ELSE 0 END AS death_at_or_before_discharge
  FROM mort_d
),
splits AS (
  SELECT hadm_id, admityear,
         CASE WHEN admityear <= 2118 THEN 'train' WHEN admityear <= 2120 THEN 'val' ELSE 'test' END AS split
  FROM idx
)
"""

READMISSION_RATE_BY_YEAR = "WITH " + COHORT_CTES + """
SELECT i.admityear, count(*) AS admissions, CAST(sum(r.readmission_event_30d) AS BIGINT) AS readmissions,
       sum(r.readmission_event_30d) / count(*) AS readmission_share
FROM idx i JOIN readm r USING (hadm_id)
GROUP BY i.admityear
"""

ADMISSION_INDEX = "WITH " + COHORT_CTES + "SELECT * FROM idx"

SILVER_ADMISSIONS = "WITH " + COHORT_CTES + """
SELECT subject_id, hadm_id, admittime, dischtime, deathtime, hospital_expire_flag AS event_flag_mortality,
       gender, anchor_age, anchor_year, admityear, duration_days, age
FROM idx
"""

COHORT_SUMMARY = "WITH " + COHORT_CTES + """
SELECT count(*) AS admissions, coalesce(avg(hospital_expire_flag) * 100.0, 0.0) AS mortality_rate_pct,
       min(duration_days) AS min_duration_days, max(duration_days) AS max_duration_days,
       avg(duration_days) AS mean_duration_days
FROM idx
"""

ADMISSIONS_PER_YEAR = "WITH " + COHORT_CTES + """
SELECT admityear, count(*) AS admissions FROM idx GROUP BY admityear
"""

LATEST_YEARS = "WITH " + COHORT_CTES + """
SELECT admityear, admissions, CAST(row_number() OVER (ORDER BY admityear DESC) AS INTEGER) AS rank
FROM (SELECT admityear, count(*) AS admissions FROM idx GROUP BY admityear)
ORDER BY admityear DESC LIMIT 5
"""

NEXT_ADMISSION = "WITH " + COHORT_CTES + "SELECT * FROM nxt_gap"

READMISSION_LABEL = "WITH " + COHORT_CTES + "SELECT * FROM readm"

MORTALITY_LABEL = "WITH " + COHORT_CTES + "SELECT * FROM mort"

IN_HOSPITAL_MORTALITY_LABEL = "WITH " + COHORT_CTES + """
SELECT hadm_id, least(duration_days / (365.0 / 12.0), 12.0) AS time_months,
       CASE WHEN duration_days <= 365 AND hospital_expire_flag = 1 THEN 1 ELSE 0 END AS event_observed
FROM idx
"""

STAY_READMIT_FLAG = "WITH " + COHORT_CTES + """
SELECT i.hadm_id, CASE WHEN i.duration_days <= 30 AND r.readmission_event_30d = 1 THEN 1 ELSE 0 END AS readmit_30d
FROM idx i JOIN readm r USING (hadm_id)
"""

ADMISSION_SPLITS = "WITH " + COHORT_CTES + "SELECT * FROM splits"

SPLIT_LABEL_COUNTS = "WITH " + COHORT_CTES + """
SELECT s.split, count(*) AS rows, CAST(sum(r.readmission_event_30d) AS BIGINT) AS readmissions,
       CAST(sum(m.mortality_event_12m) AS BIGINT) AS deaths_12m,
       CAST(sum(m.death_at_or_before_discharge) AS BIGINT) AS early_deaths,
       sum(r.readmission_event_30d) / count(*) AS readmission_rate,
       sum(m.mortality_event_12m) / count(*) AS mortality_rate
FROM splits s JOIN readm r USING (hadm_id) JOIN mort m USING (hadm_id)
GROUP BY s.split
"""

LABELLED_ROWS = "WITH " + COHORT_CTES + """
SELECT a.hadm_id, r.readmission_time_days AS time, r.readmission_event_30d AS event
FROM (SELECT DISTINCT hadm_id FROM admissions) a JOIN readm r USING (hadm_id)
"""

# Vital-sign readings of the first 24 hours, in long form.
VITAL_CTES = """
vital_rows AS (
  SELECT DISTINCT * FROM chartevents
  WHERE itemid IN (310179, 310050, 310277, 310045, 313762, 313761, 310210)
),
readings AS (
  SELECT c.hadm_id, c.stay_id, c.itemid, c.charttime,
         CASE WHEN c.itemid IN (310179, 310050) THEN 'sbp' WHEN c.itemid = 310277 THEN 'spo2'
              WHEN c.itemid = 310045 THEN 'hr' WHEN c.itemid IN (313762, 313761) THEN 'temp'
              ELSE 'rr' END AS vital,
         CASE WHEN c.itemid = 313761 THEN (c.valuenum - 32.0) * 5.0 / 9.0 ELSE c.valuenum END AS value_si
  FROM vital_rows c JOIN idx i USING (hadm_id)
  WHERE c.charttime >= i.admittime AND c.charttime < i.admittime + INTERVAL 24 HOUR
    AND c.charttime <= i.dischtime AND c.valuenum IS NOT NULL AND NOT isnan(c.valuenum)
),
kept AS (
  SELECT * FROM readings
  WHERE (vital = 'sbp' AND value_si BETWEEN 40 AND 300) OR (vital = 'spo2' AND value_si BETWEEN 50 AND 100)
     OR (vital = 'hr' AND value_si BETWEEN 20 AND 250) OR (vital = 'temp' AND value_si BETWEEN 25 AND 45)
     OR (vital = 'rr' AND value_si BETWEEN 1 AND 80)
)
"""


def _vital_stats(key: str) -> str:
    parts = []
    for v in ("sbp", "spo2", "hr", "temp", "rr"):
        val = f"CASE WHEN vital = '{v}' THEN value_si END"
        parts.append(f"avg({val}) AS {v}_mean, min({val}) AS {v}_min, max({val}) AS {v}_max, "
                     f"count({val}) AS {v}_count")
    return f"SELECT {key}, " + ", ".join(parts)


VITAL_FEATURES = "WITH " + COHORT_CTES + "," + VITAL_CTES + _vital_stats("hadm_id") + " FROM kept GROUP BY hadm_id"

VITAL_OUTLIER_COUNTS = "WITH " + COHORT_CTES + "," + VITAL_CTES + """
SELECT vital, count(*) AS readings,
       count(*) FILTER (WHERE (vital = 'sbp' AND value_si BETWEEN 40 AND 300)
                           OR (vital = 'spo2' AND value_si BETWEEN 50 AND 100)
                           OR (vital = 'hr' AND value_si BETWEEN 20 AND 250)
                           OR (vital = 'temp' AND value_si BETWEEN 25 AND 45)
                           OR (vital = 'rr' AND value_si BETWEEN 1 AND 80)) AS kept,
       count(*) FILTER (WHERE value_si < CASE vital WHEN 'sbp' THEN 40 WHEN 'spo2' THEN 50 WHEN 'hr' THEN 20
                                                    WHEN 'temp' THEN 25 ELSE 1 END) AS below,
       count(*) FILTER (WHERE value_si > CASE vital WHEN 'sbp' THEN 300 WHEN 'spo2' THEN 100 WHEN 'hr' THEN 250
                                                    WHEN 'temp' THEN 45 ELSE 80 END) AS above
FROM readings GROUP BY vital
"""

FIRST_DAY_VITAL_ROWS = "WITH " + COHORT_CTES + "," + VITAL_CTES + """
SELECT k.hadm_id, k.stay_id, k.itemid, d.label, k.vital, k.charttime, k.value_si
FROM kept k LEFT JOIN d_items d USING (itemid)
"""

_LABS = (("creatinine", 450912), ("bun", 451006), ("sodium", 450983), ("potassium", 450971),
         ("wbc", 451301), ("hemoglobin", 451222), ("platelets", 451265), ("lactate", 450813),
         ("albumin", 450862), ("bilirubin", 450885))


def _lab_stats() -> str:
    parts = []
    for name, item in _LABS:
        val = f"CASE WHEN l.itemid = {item} THEN l.valuenum END"
        latest = f"arg_max({val}, CASE WHEN l.itemid = {item} THEN (l.charttime, l.valuenum) END)"
        parts.append(f"avg({val}) AS {name}_mean, min({val}) AS {name}_min, max({val}) AS {name}_max, "
                     f"{latest} AS {name}_latest, count({val}) AS {name}_count")
    items = ", ".join(str(i) for _, i in _LABS)
    return (f"SELECT l.hadm_id, {', '.join(parts)} FROM labevents l JOIN idx i USING (hadm_id) "
            f"WHERE l.itemid IN ({items}) AND l.valuenum IS NOT NULL "
            f"AND l.charttime >= i.admittime AND l.charttime <= i.dischtime GROUP BY l.hadm_id")


LAB_FEATURES = "WITH " + COHORT_CTES + _lab_stats()

_CHAPTER_CASE = """CASE WHEN icd_version = 10 THEN CASE
  WHEN substring(code, 1, 3) BETWEEN 'A00' AND 'B99' THEN 1 WHEN substring(code, 1, 3) BETWEEN 'C00' AND 'D48' THEN 2
  WHEN substring(code, 1, 3) BETWEEN 'D50' AND 'D89' THEN 3 WHEN substring(code, 1, 3) BETWEEN 'E00' AND 'E90' THEN 4
  WHEN substring(code, 1, 3) BETWEEN 'F00' AND 'F99' THEN 5 WHEN substring(code, 1, 3) BETWEEN 'G00' AND 'G99' THEN 6
  WHEN substring(code, 1, 3) BETWEEN 'H00' AND 'H59' THEN 7 WHEN substring(code, 1, 3) BETWEEN 'H60' AND 'H95' THEN 8
  WHEN substring(code, 1, 3) BETWEEN 'I00' AND 'I99' THEN 9 WHEN substring(code, 1, 3) BETWEEN 'J00' AND 'J99' THEN 10
  WHEN substring(code, 1, 3) BETWEEN 'K00' AND 'K93' THEN 11 WHEN substring(code, 1, 3) BETWEEN 'L00' AND 'L99' THEN 12
  WHEN substring(code, 1, 3) BETWEEN 'M00' AND 'M99' THEN 13 WHEN substring(code, 1, 3) BETWEEN 'N00' AND 'N99' THEN 14
  WHEN substring(code, 1, 3) BETWEEN 'O00' AND 'O99' THEN 15 WHEN substring(code, 1, 3) BETWEEN 'P00' AND 'P96' THEN 16
  WHEN substring(code, 1, 3) BETWEEN 'Q00' AND 'Q99' THEN 17 WHEN substring(code, 1, 3) BETWEEN 'R00' AND 'R99' THEN 18
  WHEN substring(code, 1, 3) BETWEEN 'S00' AND 'T98' THEN 19 WHEN substring(code, 1, 3) BETWEEN 'V01' AND 'Y98' THEN 20
  WHEN substring(code, 1, 3) BETWEEN 'Z00' AND 'Z99' THEN 21 END END"""

DIAGNOSIS_CTES = f"""
dx_norm AS (
  SELECT subject_id, hadm_id, seq_num, replace(upper(trim(icd_code)), '.', '') AS code, icd_version
  FROM diagnoses_icd
),
ndx AS (
  SELECT min(subject_id) AS subject_id, hadm_id, seq_num, code AS icd_code, icd_version,
         CAST({_CHAPTER_CASE} AS INTEGER) AS chapter
  FROM dx_norm GROUP BY hadm_id, seq_num, code, icd_version
)
"""

NORMALIZED_DIAGNOSES = "WITH " + DIAGNOSIS_CTES + "SELECT * FROM ndx"

PRIMARY_DIAGNOSIS = "WITH " + DIAGNOSIS_CTES + """
SELECT hadm_id, min(CASE WHEN seq_num = 1 THEN icd_code END) AS primary_icd_code,
       arg_min(CASE WHEN seq_num = 1 THEN icd_version END,
               CASE WHEN seq_num = 1 THEN (icd_code, icd_version) END) AS primary_icd_version,
       arg_min(CASE WHEN seq_num = 1 THEN chapter END,
               CASE WHEN seq_num = 1 THEN (icd_code, icd_version) END) AS primary_diagnosis_group
FROM ndx GROUP BY hadm_id
"""

DIAGNOSIS_CHAPTER_FLAGS = "WITH " + DIAGNOSIS_CTES + "SELECT hadm_id, " + ", ".join(
    f"CAST(max(CASE WHEN chapter = {n} THEN 1 ELSE 0 END) AS INTEGER) AS icd_chapter_{n:02d}" for n in range(1, 22)
) + " FROM ndx GROUP BY hadm_id"

COMORBIDITY_FLAGS = "WITH " + DIAGNOSIS_CTES + """,
flags AS (
  SELECT hadm_id,
         max(CASE WHEN icd_version = 10 AND left(icd_code, 3) = 'I50' OR icd_version = 9 AND left(icd_code, 3) = '428'
             THEN 1 ELSE 0 END) AS heart_failure,
         max(CASE WHEN icd_version = 10 AND left(icd_code, 3) BETWEEN 'E10' AND 'E14'
                    OR icd_version = 9 AND left(icd_code, 3) = '250' THEN 1 ELSE 0 END) AS diabetes,
         max(CASE WHEN icd_version = 10 AND left(icd_code, 3) BETWEEN 'J40' AND 'J47'
                    OR icd_version = 9 AND left(icd_code, 3) BETWEEN '490' AND '496' THEN 1 ELSE 0 END) AS chronic_lung,
         max(CASE WHEN icd_version = 10 AND left(icd_code, 3) BETWEEN 'N17' AND 'N19'
                    OR icd_version = 9 AND left(icd_code, 3) BETWEEN '584' AND '586' THEN 1 ELSE 0 END) AS kidney_failure,
         max(CASE WHEN icd_version = 10 AND left(icd_code, 3) BETWEEN 'C00' AND 'C97'
                    OR icd_version = 9 AND left(icd_code, 3) BETWEEN '140' AND '208' THEN 1 ELSE 0 END) AS cancer
  FROM ndx GROUP BY hadm_id
)
SELECT *, heart_failure + diabetes + chronic_lung + kidney_failure + cancer AS comorbidities FROM flags
"""

DIAGNOSIS_PROFILE = """
SELECT count(*) AS rows, count(DISTINCT hadm_id) AS admissions,
       (SELECT count(*) FROM (SELECT DISTINCT replace(upper(trim(icd_code)), '.', ''), icd_version
                              FROM diagnoses_icd)) AS codes,
       count(DISTINCT CASE WHEN seq_num = 1 THEN hadm_id END) AS with_primary,
       count(DISTINCT CASE WHEN seq_num = 1 THEN hadm_id END) / count(DISTINCT hadm_id) AS primary_share
FROM diagnoses_icd
"""

DIAGNOSES_PER_VERSION = """
SELECT icd_version, count(*) AS rows, count(DISTINCT hadm_id) AS admissions FROM diagnoses_icd GROUP BY icd_version
"""

HARMONIZED_ICU_VITALS = """
SELECT v.patientunitstayid AS stay_id_eicu, p.hospitalid, v.observationoffset, u.vital, u.value
FROM vital_periodic v JOIN icu_patient p USING (patientunitstayid),
LATERAL (VALUES ('sbp', v.systemicsystolic), ('spo2', v.sao2), ('hr', v.heartrate),
                ('temp', v.temperature), ('rr', v.respiration)) AS u(vital, value)
WHERE u.value IS NOT NULL
"""


def _icu_stats() -> str:
    parts = []
    for v in ("sbp", "spo2", "hr", "temp", "rr"):
        val = f"CASE WHEN vital = '{v}' THEN value END"
        parts.append(f"avg({val}) AS {v}_mean, min({val}) AS {v}_min, max({val}) AS {v}_max, count({val}) AS {v}_count")
    return ", ".join(parts)


ICU_STAY_VITALS = """
WITH long AS (
  SELECT v.patientunitstayid, u.vital, u.value
  FROM vital_periodic v,
  LATERAL (VALUES ('sbp', v.systemicsystolic), ('spo2', v.sao2), ('hr', v.heartrate),
                  ('temp', v.temperature), ('rr', v.respiration)) AS u(vital, value)
  WHERE v.observationoffset >= 0 AND v.observationoffset < 1440 AND u.value IS NOT NULL
    AND ((u.vital = 'sbp' AND u.value BETWEEN 40 AND 300) OR (u.vital = 'spo2' AND u.value BETWEEN 50 AND 100)
      OR (u.vital = 'hr' AND u.value BETWEEN 20 AND 250) OR (u.vital = 'temp' AND u.value BETWEEN 25 AND 45)
      OR (u.vital = 'rr' AND u.value BETWEEN 1 AND 80))
)
SELECT patientunitstayid, p.hospitalid, """ + _icu_stats() + """
FROM long JOIN icu_patient p USING (patientunitstayid) GROUP BY patientunitstayid, p.hospitalid
"""

HOSPITAL_DISTRIBUTION = """
SELECT hospitalid, count(*) AS stays, count(DISTINCT uniquepid) AS patients,
       count(*) FILTER (WHERE hospitaldischargestatus = 'Expired') AS expired,
       count(hospitaldischargestatus) AS known_status,
       CASE WHEN count(hospitaldischargestatus) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE hospitaldischargestatus = 'Expired') / count(hospitaldischargestatus) END
         AS mortality_rate
FROM icu_patient GROUP BY hospitalid
"""

COERCE_NUMERIC = """
SELECT patientunitstayid, age,
       CASE WHEN regexp_full_match(trim(age), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)')
            THEN CAST(trim(age) AS DOUBLE) END AS age_num
FROM icu_patient
"""

CHART_ITEM_PROFILE = """
SELECT c.itemid, d.label, d.param_type, count(*) AS rows, count(DISTINCT c.hadm_id) AS admissions,
       count(*) FILTER (WHERE c.valuenum IS NULL OR isnan(c.valuenum)) AS null_valuenum,
       min(c.valuenum) FILTER (WHERE NOT isnan(c.valuenum)) AS min_valuenum,
       max(c.valuenum) FILTER (WHERE NOT isnan(c.valuenum)) AS max_valuenum,
       min(c.charttime) AS first_charttime, max(c.charttime) AS last_charttime
FROM chartevents c LEFT JOIN d_items d USING (itemid)
GROUP BY c.itemid, d.label, d.param_type
"""

LEAKAGE_AUDIT = "WITH " + COHORT_CTES + """,
ev AS (
  SELECT 'chartevents' AS source, hadm_id, charttime FROM chartevents
  UNION ALL SELECT 'labevents', hadm_id, charttime FROM labevents WHERE hadm_id IS NOT NULL
  UNION ALL SELECT 'discharge', hadm_id, charttime FROM discharge
)
SELECT source, count(*) AS rows, count(*) FILTER (WHERE e.charttime > i.index_time) AS after_index,
       count(*) FILTER (WHERE e.charttime < i.admittime) AS before_admit,
       count(DISTINCT CASE WHEN e.charttime > i.index_time THEN e.hadm_id END) AS admissions_after
FROM ev e JOIN idx i USING (hadm_id) GROUP BY source
"""

COHORT_FUNNEL = "WITH " + COHORT_CTES + "," + VITAL_CTES + """
SELECT 'raw_admissions' AS stage, (SELECT count(*) FROM admissions) AS rows
UNION ALL SELECT 'distinct_admissions', (SELECT count(*) FROM adm)
UNION ALL SELECT 'joined', (SELECT count(*) FROM adm JOIN patients USING (subject_id))
UNION ALL SELECT 'cohort', (SELECT count(*) FROM idx)
UNION ALL SELECT 'chart_rows', (SELECT count(*) FROM chartevents)
UNION ALL SELECT 'vital_item_rows', (SELECT count(*) FROM vital_rows)
UNION ALL SELECT 'first_day_rows', (SELECT count(*) FROM readings)
UNION ALL SELECT 'plausible_rows', (SELECT count(*) FROM kept)
"""

CLEAN_NOTES = """
SELECT note_id, hadm_id, note_type, lower(regexp_replace(text, '\\[\\*\\*.*?\\*\\*\\]', ' ', 'gs')) AS clean_text
FROM discharge
"""

# Task rows, stand-in model and Breslow curves.
RISK_CTES = COHORT_CTES + """,
design AS (
  SELECT 'readmission' AS task, i.hadm_id, s.split, r.readmission_time_days AS time,
         r.readmission_event_30d AS event, i.age, i.duration_days
  FROM idx i JOIN readm r USING (hadm_id) JOIN splits s USING (hadm_id)
  UNION ALL
  SELECT 'mortality', i.hadm_id, s.split, m.mortality_time_days, m.mortality_event_12m, i.age, i.duration_days
  FROM idx i JOIN mort m USING (hadm_id) JOIN splits s USING (hadm_id) WHERE m.death_at_or_before_discharge <> 1
),
means AS (SELECT task, avg(age) AS ma, avg(duration_days) AS md FROM design WHERE split = 'train' GROUP BY task),
ph AS (
  SELECT d.*, exp(CASE WHEN d.task = 'readmission' THEN 0.02 * (d.age - ma) + 0.05 * (d.duration_days - md)
                       ELSE 0.04 * (d.age - ma) + 0.03 * (d.duration_days - md) END) AS partial_hazard
  FROM design d JOIN means USING (task)
),
ev AS (SELECT task, time, sum(event) AS d, sum(partial_hazard) AS w FROM ph WHERE split = 'train' GROUP BY task, time),
rs AS (SELECT task, time, d, sum(w) OVER (PARTITION BY task ORDER BY time DESC) AS r FROM ev),
grid AS (
  SELECT 'readmission' AS task, CAST(g AS DOUBLE) AS t, 1.0 AS width FROM range(1, 31) r(g)
  UNION ALL SELECT 'mortality', CAST(30 * g AS DOUBLE), 1.0 FROM range(1, 13) r(g)
),
h0 AS (
  SELECT g.task, g.t, coalesce(sum(rs.d / rs.r), 0.0) AS h0
  FROM grid g LEFT JOIN rs ON rs.task = g.task AND rs.time <= g.t AND rs.d > 0
  GROUP BY g.task, g.t
),
curves AS (SELECT p.task, p.hadm_id, h.t, exp(-h.h0 * p.partial_hazard) AS s_t FROM ph p JOIN h0 h USING (task)),
last_point AS (SELECT task, max(t) AS t FROM grid GROUP BY task),
hrisk AS (
  SELECT c.task, c.hadm_id, CASE WHEN c.task = 'readmission' THEN '30d' ELSE '12m' END AS horizon,
         1.0 - c.s_t AS risk
  FROM curves c JOIN last_point l ON c.task = l.task AND c.t = l.t
)
"""

PARTIAL_HAZARD = "WITH " + RISK_CTES + "SELECT task, hadm_id, partial_hazard FROM ph"

SURVIVAL_CURVES = "WITH " + RISK_CTES + "SELECT * FROM curves"

HORIZON_RISK = "WITH " + RISK_CTES + """
SELECT task, hadm_id, horizon, risk, round(100.0 * risk, 1) AS risk_percent,
       CASE WHEN risk < 0.15 THEN 'low' WHEN risk < 0.30 THEN 'medium' ELSE 'high' END AS risk_level
FROM hrisk
"""

HAZARD_CURVE = "WITH " + RISK_CTES + """
SELECT task, hadm_id, t,
       CASE WHEN lag(s_t, 1, 1.0) OVER w = 0 THEN NULL ELSE 1.0 - s_t / lag(s_t, 1, 1.0) OVER w END AS h_t
FROM curves WINDOW w AS (PARTITION BY task, hadm_id ORDER BY t)
"""

RMST = "WITH " + RISK_CTES + "SELECT task, hadm_id, sum(s_t) AS rmst FROM curves GROUP BY task, hadm_id"

DISCHARGE_SCENARIOS = "WITH " + RISK_CTES + """,
opts AS (SELECT * FROM (VALUES ('HOME', 0.0), ('HOME HEALTH CARE', 0.15), ('SKILLED NURSING FACILITY', 0.30))
         o(option, effect)),
sc AS (
  SELECT p.task, p.hadm_id, o.option, h.t, exp(-h.h0 * p.partial_hazard * exp(o.effect)) AS s
  FROM ph p JOIN h0 h USING (task), opts o
),
per AS (
  SELECT sc.task, hadm_id, option, sum(s) AS rmst, max(CASE WHEN sc.t = l.t THEN 1.0 - s END) AS risk
  FROM sc JOIN last_point l USING (task) GROUP BY sc.task, hadm_id, option
)
SELECT p.task, p.hadm_id, p.option, p.risk, p.rmst, p.risk - b.risk AS risk_change, p.rmst - b.rmst AS rmst_change
FROM per p JOIN per b ON b.task = p.task AND b.hadm_id = p.hadm_id AND b.option = 'HOME'
"""

KAPLAN_MEIER = "WITH " + RISK_CTES + """,
km_counts AS (
  SELECT task, split, time AS t, count(*) AS m, CAST(sum(event) AS BIGINT) AS events,
         CAST(count(*) - sum(event) AS BIGINT) AS censored
  FROM design GROUP BY task, split, time
),
km_risk AS (SELECT *, CAST(sum(m) OVER (PARTITION BY task, split ORDER BY t DESC) AS BIGINT) AS at_risk
             FROM km_counts),
km_terms AS (
  SELECT *, CASE WHEN events = at_risk THEN 1 ELSE 0 END AS z,
         CASE WHEN events < at_risk THEN ln(1.0 - events / at_risk) ELSE 0.0 END AS l,
         CASE WHEN events < at_risk THEN events / (at_risk * (at_risk - events)) ELSE 0.0 END AS v
  FROM km_risk
),
km_cum AS (
  SELECT *, sum(z) OVER w AS cz, sum(l) OVER w AS cl, sum(v) OVER w AS cv
  FROM km_terms WINDOW w AS (PARTITION BY task, split ORDER BY t)
)
SELECT task, split, t, at_risk, events, censored, CASE WHEN cz > 0 THEN 0.0 ELSE exp(cl) END AS survival,
       CASE WHEN cz = 0 AND cl < 0 THEN exp(-exp(ln(-cl) + 1.959964 * sqrt(cv) / abs(cl))) END AS ci_lower,
       CASE WHEN cz = 0 AND cl < 0 THEN exp(-exp(ln(-cl) - 1.959964 * sqrt(cv) / abs(cl))) END AS ci_upper
FROM km_cum
"""

CONCORDANCE = "WITH " + RISK_CTES + """,
rr AS (SELECT d.task, d.hadm_id, d.split, d.time, d.event, round(h.risk, 12) AS risk
        FROM design d JOIN hrisk h USING (task, hadm_id)),
pairs AS (
  SELECT i.task, i.split, count(*) AS pairs, count(*) FILTER (WHERE i.risk > j.risk) AS concordant,
         count(*) FILTER (WHERE i.risk = j.risk) AS tied
  FROM rr i JOIN rr j ON i.task = j.task AND i.split = j.split AND i.hadm_id <> j.hadm_id
  WHERE i.event = 1 AND (i.time < j.time OR (i.time = j.time AND j.event = 0))
  GROUP BY i.task, i.split
),
counts AS (SELECT task, split, count(*) AS rows FROM rr GROUP BY task, split)
SELECT c.task, c.split, c.rows, coalesce(p.pairs, 0) AS pairs, coalesce(p.concordant, 0) AS concordant,
       coalesce(p.tied, 0) AS tied,
       CASE WHEN coalesce(p.pairs, 0) > 0 AND c.rows >= 10 THEN (p.concordant + 0.5 * p.tied) / p.pairs END AS c_index
FROM counts c LEFT JOIN pairs p USING (task, split)
"""

_CLASSIFICATION_CTE = """,
cls AS (
  SELECT d.hadm_id, d.split, d.event AS label, round(h.risk, 12) AS p
  FROM design d JOIN hrisk h USING (task, hadm_id) WHERE d.task = 'readmission'
),
cls_counts AS (
  SELECT split, count(*) AS rows, count(*) FILTER (WHERE label = 1) AS positives,
         count(*) FILTER (WHERE label <> 1) AS negatives
  FROM cls GROUP BY split
)
"""

ROC_AUC = "WITH " + RISK_CTES + _CLASSIFICATION_CTE + """,
u AS (
  SELECT a.split, sum(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS u
  FROM cls a JOIN cls b ON a.split = b.split AND a.label = 1 AND b.label <> 1 GROUP BY a.split
)
SELECT c.split, c.positives, c.negatives,
       CASE WHEN c.positives > 0 AND c.negatives > 0 AND c.rows >= 10 THEN u.u / (c.positives * c.negatives) END
         AS auc
FROM cls_counts c LEFT JOIN u USING (split)
"""

BRIER_SCORE = "WITH " + RISK_CTES + _CLASSIFICATION_CTE + """
SELECT split, count(*) AS rows, CASE WHEN count(*) >= 10 THEN avg((p - label) * (p - label)) END AS brier
FROM cls GROUP BY split
"""

AVERAGE_PRECISION = "WITH " + RISK_CTES + _CLASSIFICATION_CTE + """,
thr AS (SELECT split, p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
        FROM cls GROUP BY split, p),
cum AS (SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp FROM thr
        WINDOW w AS (PARTITION BY split ORDER BY p DESC)),
ap AS (SELECT split, sum(pos * tp / (tp + fp)) AS s FROM cum GROUP BY split)
SELECT c.split, c.positives,
       CASE WHEN c.positives > 0 AND c.rows >= 10 THEN ap.s / c.positives END AS average_precision
FROM cls_counts c LEFT JOIN ap USING (split)
"""

_HORIZON_CTE = """,
hz AS (
  SELECT d.task, d.time, d.event, round(h.risk, 12) AS risk,
         CASE WHEN d.event = 1 AND d.time <= CASE WHEN d.task = 'readmission' THEN 30.0 ELSE 360.0 END
              THEN 1 ELSE 0 END AS label
  FROM design d JOIN hrisk h USING (task, hadm_id)
  WHERE d.split = 'test'
    AND NOT (d.event = 0 AND d.time < CASE WHEN d.task = 'readmission' THEN 30.0 ELSE 360.0 END)
)
"""

THRESHOLD_METRICS = "WITH " + RISK_CTES + _HORIZON_CTE + """,
th AS (SELECT CAST(threshold AS DOUBLE) AS threshold FROM (VALUES (0.15), (0.30)) t(threshold)),
cm AS (
  SELECT task, threshold, count(*) FILTER (WHERE risk >= threshold AND label = 1) AS tp,
         count(*) FILTER (WHERE risk >= threshold AND label <> 1) AS fp,
         count(*) FILTER (WHERE risk < threshold AND label <> 1) AS tn,
         count(*) FILTER (WHERE risk < threshold AND label = 1) AS fn
  FROM hz, th GROUP BY task, threshold
)
SELECT *, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
       CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity
FROM cm
"""

HORIZON_AUC = "WITH " + RISK_CTES + _HORIZON_CTE + """,
hc AS (SELECT task, count(*) AS rows_used, count(*) FILTER (WHERE label = 1) AS positives,
              count(*) FILTER (WHERE label = 0) AS negatives FROM hz GROUP BY task),
hu AS (
  SELECT a.task, sum(CASE WHEN a.risk > b.risk THEN 1.0 WHEN a.risk = b.risk THEN 0.5 ELSE 0.0 END) AS u
  FROM hz a JOIN hz b ON a.task = b.task AND a.label = 1 AND b.label = 0 GROUP BY a.task
)
SELECT hc.task, hc.rows_used, hc.positives,
       CASE WHEN hc.positives > 0 AND hc.negatives > 0 AND hc.rows_used >= 10 THEN hu.u / (hc.positives * hc.negatives) END AS auc
FROM hc LEFT JOIN hu USING (task)
"""

_TEST_ROWS = """,
test_rows AS (SELECT task, hadm_id, time, event FROM design WHERE split = 'test'),
cens AS (
  SELECT task, time AS t, count(*) AS m, count(*) FILTER (WHERE event = 0) AS c FROM test_rows GROUP BY task, time
),
cens_n AS (SELECT *, sum(m) OVER (PARTITION BY task ORDER BY t DESC) AS n FROM cens),
cens_terms AS (
  SELECT task, t, CASE WHEN c = n THEN 1 ELSE 0 END AS z, CASE WHEN c < n THEN ln(1.0 - c / n) ELSE 0.0 END AS l
  FROM cens_n
)
"""

INTEGRATED_BRIER = "WITH " + RISK_CTES + _TEST_ROWS + """,
g_before AS (
  SELECT r.task, r.hadm_id, r.time, r.event,
         CASE WHEN coalesce(sum(ct.z), 0) > 0 THEN 0.0 ELSE exp(coalesce(sum(ct.l), 0.0)) END AS gb
  FROM test_rows r LEFT JOIN cens_terms ct ON ct.task = r.task AND ct.t < r.time
  GROUP BY r.task, r.hadm_id, r.time, r.event
),
g_grid AS (
  SELECT g.task, g.t, CASE WHEN coalesce(sum(ct.z), 0) > 0 THEN 0.0 ELSE exp(coalesce(sum(ct.l), 0.0)) END AS gt
  FROM grid g LEFT JOIN cens_terms ct ON ct.task = g.task AND ct.t <= g.t GROUP BY g.task, g.t
),
terms AS (
  SELECT c.task, c.t, CASE WHEN b.time <= c.t AND b.event = 1 THEN c.s_t * c.s_t / b.gb
                           WHEN b.time > c.t THEN (1 - c.s_t) * (1 - c.s_t) / gg.gt ELSE 0.0 END AS v
  FROM curves c JOIN g_before b USING (task, hadm_id) JOIN g_grid gg ON gg.task = c.task AND gg.t = c.t
),
bs AS (SELECT task, t, avg(v) AS bs, count(*) AS rows FROM terms GROUP BY task, t),
seg AS (SELECT *, lag(t) OVER w AS pt, lag(bs) OVER w AS pb FROM bs WINDOW w AS (PARTITION BY task ORDER BY t))
SELECT task, max(rows) AS rows, arg_max(bs, t) AS brier_at_horizon,
       sum(CASE WHEN pt IS NOT NULL THEN (bs + pb) / 2 * (t - pt) END) / (max(t) - min(t)) AS ibs
FROM seg GROUP BY task
"""

CALIBRATION_BINS = "WITH " + RISK_CTES + """,
cal AS (
  SELECT d.task, d.time, d.event, h.risk, CAST(least(floor(h.risk * 10) + 1, 10) AS INTEGER) AS bin
  FROM design d JOIN hrisk h USING (task, hadm_id) WHERE d.split = 'test'
),
cal_t AS (SELECT task, bin, time AS t, count(*) AS m, sum(event) AS d FROM cal GROUP BY task, bin, time),
cal_n AS (SELECT *, sum(m) OVER (PARTITION BY task, bin ORDER BY t DESC) AS n FROM cal_t),
cal_s AS (
  SELECT c.task, c.bin, CASE WHEN sum(CASE WHEN d = n THEN 1 ELSE 0 END) > 0 THEN 0.0
                             ELSE exp(sum(CASE WHEN d < n THEN ln(1.0 - d / n) ELSE 0.0 END)) END AS s
  FROM cal_n c JOIN last_point l ON l.task = c.task AND c.t <= l.t GROUP BY c.task, c.bin
)
SELECT c.task, c.bin, count(*) AS rows, avg(c.risk) AS mean_predicted, 1.0 - coalesce(max(s.s), 1.0) AS observed
FROM cal c LEFT JOIN cal_s s USING (task, bin) GROUP BY c.task, c.bin
"""

SCORE_HISTOGRAM = "WITH " + RISK_CTES + _CLASSIFICATION_CTE + """,
t AS (SELECT * FROM cls WHERE split = 'test'),
rng AS (SELECT label, min(p) AS lo, max(p) AS hi FROM t GROUP BY label),
binned AS (
  SELECT t.label, CASE WHEN r.hi = r.lo THEN 1 ELSE CAST(least(floor((t.p - r.lo) / (r.hi - r.lo) * 30) + 1, 30)
                       AS INTEGER) END AS bin
  FROM t JOIN rng r USING (label)
),
counts AS (SELECT label, bin, count(*) AS n FROM binned GROUP BY label, bin)
SELECT r.label, CAST(b.bin AS INTEGER) AS bin, r.lo + (b.bin - 1) * (r.hi - r.lo) / 30 AS lower,
       r.lo + b.bin * (r.hi - r.lo) / 30 AS upper, coalesce(c.n, 0) AS count
FROM rng r CROSS JOIN range(1, 31) b(bin) LEFT JOIN counts c ON c.label = r.label AND c.bin = b.bin
"""

WARD_RISK_SUMMARY = "WITH " + RISK_CTES + """,
lv AS (SELECT *, CASE WHEN risk < 0.15 THEN 'low' WHEN risk < 0.30 THEN 'medium' ELSE 'high' END AS lvl FROM hrisk),
w AS (
  SELECT i.hadm_id, i.subject_id, i.admission_location, i.discharge_location, i.hospital_expire_flag,
         r.risk AS r_risk, r.lvl AS r_level, m.lvl AS m_level
  FROM idx i JOIN splits s USING (hadm_id)
  LEFT JOIN lv r ON r.hadm_id = i.hadm_id AND r.task = 'readmission'
  LEFT JOIN lv m ON m.hadm_id = i.hadm_id AND m.task = 'mortality'
  WHERE s.split = 'test'
)
SELECT admission_location, grouping(admission_location) = 1 AS is_total, count(*) AS admissions,
       count(DISTINCT subject_id) AS patients, count(*) FILTER (WHERE r_level = 'high') AS high_readmission,
       count(*) FILTER (WHERE m_level = 'high') AS high_mortality,
       count(*) FILTER (WHERE r_level = 'high') / count(*) AS high_readmission_share,
       count(*) FILTER (WHERE m_level = 'high') / count(*) AS high_mortality_share,
       avg(hospital_expire_flag) AS observed_mortality, avg(r_risk) AS expected_readmission,
       count(*) FILTER (WHERE discharge_location = 'HOME') AS home,
       count(*) FILTER (WHERE discharge_location = 'HOME HEALTH CARE') AS home_health_care,
       count(*) FILTER (WHERE discharge_location = 'SKILLED NURSING FACILITY') AS snf
FROM w GROUP BY ROLLUP (admission_location)
"""

KAPLAN_MEIER_BY_DESTINATION = "WITH " + RISK_CTES + """,
kd AS (
  SELECT d.time, d.event, i.discharge_location
  FROM design d JOIN idx i USING (hadm_id) WHERE d.task = 'readmission' AND d.split = 'train'
),
kd_t AS (SELECT discharge_location, time AS t, count(*) AS m, sum(event) AS d FROM kd GROUP BY ALL),
kd_n AS (SELECT *, sum(m) OVER (PARTITION BY discharge_location ORDER BY t DESC) AS n FROM kd_t),
g AS (SELECT CAST(x AS DOUBLE) AS t FROM range(1, 31) r(x)),
groups AS (SELECT DISTINCT discharge_location FROM kd),
surv AS (
  SELECT gr.discharge_location, g.t,
         CASE WHEN coalesce(sum(CASE WHEN k.d = k.n THEN 1 ELSE 0 END), 0) > 0 THEN 0.0
              ELSE exp(coalesce(sum(CASE WHEN k.d < k.n THEN ln(1.0 - k.d / k.n) ELSE 0.0 END), 0.0)) END AS survival
  FROM groups gr CROSS JOIN g
  LEFT JOIN kd_n k ON k.discharge_location IS NOT DISTINCT FROM gr.discharge_location AND k.t <= g.t
  GROUP BY gr.discharge_location, g.t
),
risk_set AS (
  SELECT gr.discharge_location, g.t, count(kd.time) AS at_risk
  FROM groups gr CROSS JOIN g
  LEFT JOIN kd ON kd.discharge_location IS NOT DISTINCT FROM gr.discharge_location AND kd.time >= g.t
  GROUP BY gr.discharge_location, g.t
)
SELECT s.discharge_location, s.t, r.at_risk, s.survival, 1.0 - s.survival AS risk
FROM surv s JOIN risk_set r ON r.discharge_location IS NOT DISTINCT FROM s.discharge_location AND r.t = s.t
"""

LATEST_VITALS = """
WITH cur AS (SELECT DISTINCT hadm_id FROM admissions WHERE dischtime IS NULL),
rows AS (
  SELECT DISTINCT * FROM chartevents
  WHERE itemid IN (310179, 310050, 310277, 310045, 313762, 313761) AND valuenum IS NOT NULL AND NOT isnan(valuenum)
),
r AS (
  SELECT c.hadm_id, c.charttime, c.storetime,
         CASE WHEN c.itemid IN (310179, 310050) THEN 'sbp' WHEN c.itemid = 310277 THEN 'spo2'
              WHEN c.itemid = 310045 THEN 'hr' ELSE 'temp' END AS vital,
         CASE WHEN c.itemid = 313761 THEN (c.valuenum - 32.0) * 5.0 / 9.0 ELSE c.valuenum END AS value
  FROM rows c JOIN cur USING (hadm_id)
),
k AS (
  SELECT * FROM r WHERE (vital = 'sbp' AND value BETWEEN 40 AND 300) OR (vital = 'spo2' AND value BETWEEN 50 AND 100)
     OR (vital = 'hr' AND value BETWEEN 20 AND 250) OR (vital = 'temp' AND value BETWEEN 25 AND 45)
)
SELECT hadm_id, vital, arg_max(charttime, (charttime, storetime IS NOT NULL, storetime, value)) AS charttime,
       arg_max(value, (charttime, storetime IS NOT NULL, storetime, value)) AS value
FROM k GROUP BY hadm_id, vital
"""

DISCHARGE_WORKLIST = "WITH " + RISK_CTES + """,
cur AS (
  SELECT a.hadm_id, a.subject_id, a.admittime, a.admission_location,
         CAST(p.anchor_age + year(a.admittime) - p.anchor_year AS INTEGER) AS age,
         date_diff('day', CAST(a.admittime AS DATE), DATE '2125-01-01') AS duration_days
  FROM (SELECT DISTINCT * FROM admissions WHERE dischtime IS NULL) a JOIN patients p USING (subject_id)
  WHERE p.anchor_age + year(a.admittime) - p.anchor_year >= 18
),
h_last AS (SELECT h.task, h.h0 FROM h0 h JOIN last_point l ON l.task = h.task AND l.t = h.t),
sc AS (
  SELECT c.hadm_id,
         max(CASE WHEN m.task = 'readmission' THEN 1.0 - exp(-hl.h0 * exp(0.02 * (c.age - m.ma)
             + 0.05 * (c.duration_days - m.md))) END) AS readmission_risk,
         max(CASE WHEN m.task = 'mortality' THEN 1.0 - exp(-hl.h0 * exp(0.04 * (c.age - m.ma)
             + 0.03 * (c.duration_days - m.md))) END) AS mortality_risk
  FROM cur c CROSS JOIN means m JOIN h_last hl ON hl.task = m.task GROUP BY c.hadm_id
),
lv AS (""" + LATEST_VITALS.replace("WITH cur AS", "SELECT * FROM (WITH cur AS") + """)),
vit AS (
  SELECT hadm_id, max(value) FILTER (WHERE vital = 'sbp') AS sbp, max(value) FILTER (WHERE vital = 'spo2') AS spo2,
         max(value) FILTER (WHERE vital = 'hr') AS hr, max(value) FILTER (WHERE vital = 'temp') AS temp
  FROM lv GROUP BY hadm_id
)
SELECT c.admission_location,
       CAST(row_number() OVER (PARTITION BY c.admission_location
                               ORDER BY s.mortality_risk DESC, s.readmission_risk DESC, c.hadm_id) AS INTEGER) AS rank,
       c.hadm_id, c.subject_id, c.admittime, c.age, s.readmission_risk, s.mortality_risk,
       CASE WHEN s.readmission_risk < 0.15 THEN 'low' WHEN s.readmission_risk < 0.30 THEN 'medium' ELSE 'high' END
         AS readmission_level,
       CASE WHEN s.mortality_risk < 0.15 THEN 'low' WHEN s.mortality_risk < 0.30 THEN 'medium' ELSE 'high' END
         AS mortality_level,
       v.sbp, v.spo2, v.hr, v.temp
FROM cur c JOIN sc s USING (hadm_id) LEFT JOIN vit v USING (hadm_id)
"""

ROC_CURVE = "WITH " + RISK_CTES + _CLASSIFICATION_CTE + """,
thr AS (SELECT split, p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
        FROM cls GROUP BY split, p),
cum AS (SELECT split, p AS threshold, CAST(sum(pos) OVER w AS BIGINT) AS tp, CAST(sum(neg) OVER w AS BIGINT) AS fp
        FROM thr WINDOW w AS (PARTITION BY split ORDER BY p DESC)),
both_classes AS (SELECT * FROM cls_counts WHERE positives > 0 AND negatives > 0)
SELECT c.split, c.threshold, c.tp, c.fp, c.tp / b.positives AS tpr, c.fp / b.negatives AS fpr
FROM cum c JOIN both_classes b USING (split)
UNION ALL
SELECT split, CAST(NULL AS DOUBLE), CAST(0 AS BIGINT), CAST(0 AS BIGINT), 0.0, 0.0 FROM both_classes
"""


def _gold_sql() -> str:
    """Common table expressions building the Gold feature columns in DuckDB (``gold``)."""
    from carecurve.operators.gold import CHAPTER_COLUMNS, LAB_STAT_COLUMNS, VITAL_STAT_COLUMNS

    flags = ", ".join(f"CAST(max(CASE WHEN chapter = {n} THEN 1 ELSE 0 END) AS INTEGER) AS icd_chapter_{n:02d}"
                      for n in range(1, 22))
    feats = ", ".join([*VITAL_STAT_COLUMNS, *LAB_STAT_COLUMNS, *CHAPTER_COLUMNS])
    return ("WITH " + COHORT_CTES + "," + VITAL_CTES + "," + DIAGNOSIS_CTES
            + ", vf AS (" + _vital_stats("hadm_id") + " FROM kept GROUP BY hadm_id)"
            + ", lf AS (" + _lab_stats() + ")"
            + f", dxf AS (SELECT hadm_id, {flags} FROM ndx GROUP BY hadm_id)"
            + """, gold AS (
  SELECT i.hadm_id, i.gender, s.split,
         CASE WHEN i.gender IN ('M', 'm') THEN 1 WHEN i.gender IN ('F', 'f') THEN 0 END AS gender_code,
         i.age, i.duration_days, """ + feats + """
  FROM idx i JOIN splits s USING (hadm_id) LEFT JOIN vf USING (hadm_id) LEFT JOIN lf USING (hadm_id)
  LEFT JOIN dxf USING (hadm_id)
)
""")


def _train_medians() -> str:
    from carecurve.operators.gold import FEATURE_COLUMNS

    parts = [f"SELECT '{f}' AS feature, median(CAST({f} AS DOUBLE)) AS median FROM gold WHERE split = 'train'"
             for f in FEATURE_COLUMNS]
    return _gold_sql() + " UNION ALL ".join(parts)


def _feature_coverage() -> str:
    from carecurve.operators.gold import LAB_STAT_COLUMNS, VITAL_STAT_COLUMNS

    cols = [c for c in (*VITAL_STAT_COLUMNS, *LAB_STAT_COLUMNS) if not c.endswith("_count")]
    parts = [f"SELECT '{c}' AS feature, avg(CASE WHEN {c} IS NULL THEN 1.0 ELSE 0.0 END) AS missing_rate, "
             f"CAST(min({c}) AS DOUBLE) AS min, CAST(max({c}) AS DOUBLE) AS max FROM gold" for c in cols]
    means = [f"{v}_mean" for v in ("sbp", "spo2", "hr", "temp", "rr")]
    all_null = " AND ".join(f"{m} IS NULL" for m in means)
    any_null = " OR ".join(f"{m} IS NULL" for m in means)
    parts.append(f"SELECT 'any_vital', avg(CASE WHEN {all_null} THEN 1.0 ELSE 0.0 END), CAST(NULL AS DOUBLE), "
                 f"CAST(NULL AS DOUBLE) FROM gold")
    parts.append(f"SELECT 'all_vitals', avg(CASE WHEN {any_null} THEN 1.0 ELSE 0.0 END), CAST(NULL AS DOUBLE), "
                 f"CAST(NULL AS DOUBLE) FROM gold")
    return _gold_sql() + " UNION ALL ".join(parts)


TRAIN_MEDIANS = _train_medians()

FEATURE_COVERAGE = _feature_coverage()

ENCODE_GENDER = "WITH " + COHORT_CTES + """
SELECT hadm_id, gender,
       CAST(CASE WHEN gender IN ('M', 'm') THEN 1 WHEN gender IN ('F', 'f') THEN 0 END AS INTEGER) AS gender_code
FROM idx
"""


def _imputed_sql() -> str:
    """Adds ``med`` (train medians), ``fills`` and ``imputed`` (long form) to the Gold expressions."""
    from carecurve.operators.gold import FEATURE_COLUMNS

    meds = " UNION ALL ".join(
        f"SELECT '{f}' AS feature, median(CAST({f} AS DOUBLE)) AS median FROM gold WHERE split = 'train'"
        for f in FEATURE_COLUMNS)
    longs = " UNION ALL ".join(
        f"SELECT hadm_id, split, '{f}' AS feature, CAST({f} AS DOUBLE) AS raw FROM gold" for f in FEATURE_COLUMNS)
    return _gold_sql() + f""", med AS ({meds}),
fills AS (
  SELECT feature, CASE WHEN feature LIKE 'icd_chapter_%' OR median IS NULL THEN 0.0 ELSE median END AS fill FROM med
),
imputed AS (
  SELECT l.hadm_id, l.feature, l.split, coalesce(l.raw, f.fill) AS value
  FROM ({longs}) l JOIN fills f USING (feature)
)
"""


IMPUTE_FEATURES = _imputed_sql() + "SELECT hadm_id, feature, split, value FROM imputed"

STANDARDIZE_FEATURES = _imputed_sql() + """,
moments AS (
  SELECT feature, avg(value) AS m, CASE WHEN coalesce(stddev_pop(value), 0) = 0 THEN 1.0 ELSE stddev_pop(value) END AS s
  FROM imputed WHERE split = 'train' GROUP BY feature
)
SELECT i.hadm_id, i.feature, i.split, (i.value - m.m) / m.s AS z FROM imputed i JOIN moments m USING (feature)
"""

SAMPLE_CAPPED = "WITH " + COHORT_CTES + """,
hashed AS (
  SELECT hadm_id, ((hadm_id % 4294967296) * 40503 + 42) % 4294967296 AS h
  FROM splits WHERE split = 'train'
)
SELECT hadm_id, h FROM hashed WHERE h < 0.1 * 4294967296 ORDER BY h, hadm_id LIMIT 50000
"""

ENCODE_CATEGORIES = "WITH " + COHORT_CTES + """,
g AS (SELECT i.*, s.split FROM idx i JOIN splits s USING (hadm_id)),
long AS (
  SELECT hadm_id, split, 'admission_type' AS "column", admission_type AS value FROM g
  UNION ALL SELECT hadm_id, split, 'insurance', insurance FROM g
  UNION ALL SELECT hadm_id, split, 'marital_status', marital_status FROM g
  UNION ALL SELECT hadm_id, split, 'race', race FROM g
  UNION ALL SELECT hadm_id, split, 'discharge_location', discharge_location FROM g
),
levels AS (SELECT DISTINCT "column", value AS level FROM long WHERE split = 'train' AND value IS NOT NULL)
SELECT l.hadm_id, l."column", v.level, CAST(CASE WHEN l.value = v.level THEN 1 ELSE 0 END AS INTEGER) AS indicator
FROM long l JOIN levels v USING ("column")
"""

HOURLY_VITAL_WINDOWS = """
WITH rows AS (
  SELECT DISTINCT * FROM chartevents
  WHERE itemid IN (310179, 310050, 310277, 310045, 313762, 313761, 310210) AND valuenum IS NOT NULL
    AND NOT isnan(valuenum)
),
r AS (
  SELECT stay_id, hadm_id, charttime,
         CASE WHEN itemid IN (310179, 310050) THEN 'sbp' WHEN itemid = 310277 THEN 'spo2'
              WHEN itemid = 310045 THEN 'hr' WHEN itemid IN (313762, 313761) THEN 'temp' ELSE 'rr' END AS vital,
         CASE WHEN itemid = 313761 THEN (valuenum - 32.0) * 5.0 / 9.0 ELSE valuenum END AS value
  FROM rows
),
k AS (
  SELECT * FROM r WHERE (vital = 'sbp' AND value BETWEEN 40 AND 300) OR (vital = 'spo2' AND value BETWEEN 50 AND 100)
     OR (vital = 'hr' AND value BETWEEN 20 AND 250) OR (vital = 'temp' AND value BETWEEN 25 AND 45)
     OR (vital = 'rr' AND value BETWEEN 1 AND 80)
)
SELECT stay_id, vital, date_trunc('hour', charttime) AS window_start, min(hadm_id) AS hadm_id, count(*) AS readings,
       avg(value) AS mean_value
FROM k GROUP BY stay_id, vital, date_trunc('hour', charttime)
"""

LATEST_VITALS_STREAM = LATEST_VITALS

CHART_STREAM_INGEST = """
SELECT itemid, count(*) AS rows, min(charttime) AS first_charttime, max(charttime) AS last_charttime
FROM chartevents GROUP BY itemid
"""

# Earlier hospital use and occupancy.
ADMISSION_HISTORY = "WITH " + COHORT_CTES + """,
earlier AS (
  SELECT i.hadm_id, a.dischtime, a.edregtime, a.dischtime >= i.admittime - INTERVAL 365 DAY AS recent,
         date_diff('day', CAST(a.admittime AS DATE), CAST(a.dischtime AS DATE)) AS days
  FROM idx i JOIN adm a ON a.subject_id = i.subject_id AND a.admittime <= a.dischtime AND a.dischtime <= i.admittime
)
SELECT i.hadm_id, count(*) FILTER (WHERE e.recent) AS prior_stays,
       count(*) FILTER (WHERE e.recent AND e.edregtime IS NOT NULL) AS prior_emergency_stays,
       CAST(coalesce(sum(e.days) FILTER (WHERE e.recent), 0) AS BIGINT) AS prior_bed_days,
       date_diff('second', max(e.dischtime), i.admittime) / 86400.0 AS days_since_discharge
FROM idx i LEFT JOIN earlier e ON e.hadm_id = i.hadm_id GROUP BY i.hadm_id, i.admittime
"""

DAILY_CENSUS = """
WITH stays AS (SELECT DISTINCT * FROM admissions WHERE dischtime IS NULL OR dischtime >= admittime),
days AS (
  SELECT CAST(unnest(generate_series((SELECT CAST(min(admittime) AS DATE) FROM stays), DATE '2124-12-31', INTERVAL 1 DAY)) AS DATE) AS day
),
grid AS (SELECT day, admission_location FROM days, (SELECT DISTINCT admission_location FROM stays)),
came AS (SELECT admission_location, CAST(admittime AS DATE) AS day, count(*) AS n FROM stays GROUP BY ALL),
went AS (
  SELECT admission_location, CAST(dischtime AS DATE) AS day, count(*) AS n,
         count(*) FILTER (WHERE hospital_expire_flag = 1) AS died
  FROM stays WHERE dischtime IS NOT NULL GROUP BY ALL
)
SELECT g.day, g.admission_location, coalesce(c.n, 0) AS admitted, coalesce(w.n, 0) AS discharged,
       coalesce(w.died, 0) AS died,
       CAST(sum(coalesce(c.n, 0) - coalesce(w.n, 0)) OVER (PARTITION BY g.admission_location ORDER BY g.day) AS BIGINT) AS in_hospital
FROM grid g
LEFT JOIN came c ON c.day = g.day AND c.admission_location IS NOT DISTINCT FROM g.admission_location
LEFT JOIN went w ON w.day = g.day AND w.admission_location IS NOT DISTINCT FROM g.admission_location
"""
