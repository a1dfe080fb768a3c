-- Readmission rate by diagnosis category and by whether the diagnosis was revised.
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id ORDER BY loaded_at, source_offset, raw_json,
                patient_id, patient_name, age, gender, ward, admit_timestamp, discharge_ts, diagnosis_code, physician_id, insurance_type) AS rn
        FROM bronze_admissions)
    WHERE rn = 1
), typed AS (
    SELECT event_id, patient_id, physician_id, ward, diagnosis_code, insurance_type,
           CASE WHEN regexp_full_match(admit_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(replace(admit_timestamp, 'T', ' ') AS TIMESTAMP) END AS admit_ts,
           CASE WHEN regexp_full_match(discharge_ts, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(replace(discharge_ts, 'T', ' ') AS TIMESTAMP) END AS discharge_ts
    FROM kept
), facts AS (
    SELECT event_id, patient_id, physician_id, ward, diagnosis_code, insurance_type,
           admit_ts, discharge_ts,
           (floor(epoch(discharge_ts)) - floor(epoch(admit_ts))) / 3600.0 AS length_of_stay_hours,
           ward = 'Emergency' AS is_er_admission
    FROM typed
), flagged AS (
    SELECT *, lag(discharge_ts) OVER (
        PARTITION BY patient_id ORDER BY admit_ts, event_id NULLS FIRST) AS prev_discharge_ts
    FROM facts WHERE admit_ts IS NOT NULL
), flags AS (
    SELECT patient_id, diagnosis_code,
           (floor(epoch(admit_ts)) - floor(epoch(prev_discharge_ts))) / 86400.0 AS days_since_last_discharge,
           prev_discharge_ts IS NOT NULL
             AND (floor(epoch(admit_ts)) - floor(epoch(prev_discharge_ts))) / 86400.0 <= 30 AS is_30day_readmission
    FROM flagged
), latest AS (
    SELECT patient_id, diagnosis_code AS current_diagnosis_code,
           diagnosis_desc AS current_diagnosis_desc, icd10_category, recorded_at AS last_updated
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY patient_id
            ORDER BY recorded_at DESC NULLS LAST, event_id DESC NULLS LAST,
                     loaded_at, source_offset, raw_json,
                     event_id, diagnosis_code, diagnosis_desc, icd10_category, recorded_at) AS rn
        FROM bronze_diagnoses)
    WHERE rn = 1
), first AS (
    SELECT patient_id, diagnosis_code AS original_diagnosis_code
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY patient_id
            ORDER BY recorded_at ASC NULLS LAST, event_id ASC NULLS LAST,
                     loaded_at, source_offset, raw_json,
                     event_id, diagnosis_code, diagnosis_desc, icd10_category, recorded_at) AS rn
        FROM bronze_diagnoses)
    WHERE rn = 1
), diagnoses AS (
    SELECT l.patient_id, l.current_diagnosis_code, l.current_diagnosis_desc, l.icd10_category,
           l.last_updated, f.original_diagnosis_code,
           f.original_diagnosis_code <> l.current_diagnosis_code AS diagnosis_was_revised
    FROM latest l LEFT JOIN first f ON l.patient_id IS NOT DISTINCT FROM f.patient_id
)
SELECT CASE WHEN f.diagnosis_code <> 'None' THEN split_part(f.diagnosis_code, '.', 1) END AS diagnosis_category,
       d.diagnosis_was_revised, count(*) AS total_admissions,
       count(*) FILTER (is_30day_readmission) AS readmissions_30day,
       floor(1000.0 * count(*) FILTER (is_30day_readmission) / count(*) + 0.5) / 10 AS readmission_rate_pct
FROM flags f LEFT JOIN diagnoses d ON f.patient_id = d.patient_id AND f.patient_id <> 'None'
GROUP BY ALL
