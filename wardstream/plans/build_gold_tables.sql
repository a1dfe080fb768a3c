-- Rows of the three KPI tables: one per (day, ward) of bed events, per day of dated emergency
-- admissions, and per (day, ward) of dated admissions.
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
),
kept_beds AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id ORDER BY loaded_at, source_offset, raw_json,
                bed_id, ward, status, patient_id, event_timestamp) AS rn
        FROM bronze_bed_events)
    WHERE rn = 1
), beds AS (
    SELECT event_id, bed_id, ward, status, patient_id,
           CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(replace(event_timestamp, 'T', ' ') AS TIMESTAMP) END AS event_ts,
           CAST(status = 'OCCUPIED' AS INTEGER) AS is_occupied
    FROM kept_beds
)
SELECT 'kpi_bed_utilization' AS table_name,
       (SELECT count(*) FROM (SELECT DISTINCT CAST(event_ts AS DATE), ward FROM beds))::BIGINT AS row_count
UNION ALL
SELECT 'kpi_er_wait_times',
       (SELECT count(*) FROM (SELECT DISTINCT CAST(admit_ts AS DATE) FROM facts
                              WHERE is_er_admission AND admit_ts IS NOT NULL))::BIGINT
UNION ALL
SELECT 'kpi_readmission_risk',
       (SELECT count(*) FROM (SELECT DISTINCT CAST(admit_ts AS DATE), ward FROM facts
                              WHERE admit_ts IS NOT NULL))::BIGINT
