-- Type 3 diagnosis dimension: first-ever code beside the latest one per patient.
WITH latest AS (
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
)
SELECT l.patient_id, l.current_diagnosis_code, l.current_diagnosis_desc, l.icd10_category,
       l.last_updated, f.original_diagnosis_code,
       f.original_diagnosis_code <> l.current_diagnosis_code AS diagnosis_was_revised
FROM latest l LEFT JOIN first f ON l.patient_id IS NOT DISTINCT FROM f.patient_id
