-- Type 1 patient dimension: the newest admission row per patient, stamped 2026-04-01 06:00 UTC.
SELECT patient_id, patient_name, age, gender, insurance_type,
       TIMESTAMP '2026-04-01 06:00:00' AS updated_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY patient_id
        ORDER BY admit_timestamp DESC NULLS LAST, event_id DESC NULLS LAST,
                 loaded_at, source_offset, raw_json,
                 event_id, patient_name, age, gender, ward, admit_timestamp, discharge_ts,
                 diagnosis_code, physician_id, insurance_type) AS rn
    FROM bronze_admissions)
WHERE rn = 1
