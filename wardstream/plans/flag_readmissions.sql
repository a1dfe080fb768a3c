-- Previous discharge and 30-day readmission flag per dated admission.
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
    SELECT event_id, patient_id, ward, admit_ts, discharge_ts, prev_discharge_ts,
           (floor(epoch(admit_ts)) - floor(epoch(prev_discharge_ts))) / 86400.0 AS days_since_last_discharge,
           prev_discharge_ts IS NOT NULL
             AND (floor(epoch(admit_ts)) - floor(epoch(prev_discharge_ts))) / 86400.0 <= 30 AS is_30day_readmission
    FROM flagged
)
SELECT * FROM flags
