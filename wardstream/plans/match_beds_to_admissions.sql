-- The latest-begun admission under way at each occupied-bed event.
WITH bed_kept AS (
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
    FROM bed_kept
), kept AS (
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
)
SELECT b.event_id, b.bed_id, b.ward, b.patient_id, b.event_ts,
       a.event_id AS admission_event_id, a.ward AS admission_ward, a.admit_ts
FROM beds b LEFT JOIN facts a
  ON a.patient_id = b.patient_id AND b.patient_id <> 'None'
 AND a.admit_ts <= b.event_ts AND (a.discharge_ts IS NULL OR b.event_ts < a.discharge_ts)
WHERE b.status = 'OCCUPIED' AND b.event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.event_id ORDER BY a.admit_ts DESC NULLS LAST, a.event_id DESC NULLS LAST) = 1
