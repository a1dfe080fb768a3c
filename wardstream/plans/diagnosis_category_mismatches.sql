-- First-loaded diagnosis events whose stated category is not the code up to its first dot.
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id ORDER BY loaded_at, source_offset, raw_json,
                patient_id, diagnosis_code, diagnosis_desc, icd10_category, recorded_at) AS rn
        FROM bronze_diagnoses)
    WHERE rn = 1
), derived AS (
    SELECT event_id, patient_id, diagnosis_code, icd10_category,
           CASE WHEN diagnosis_code IS NOT NULL THEN split_part(diagnosis_code, '.', 1) END AS derived_category
    FROM kept
)
SELECT * FROM derived WHERE icd10_category IS DISTINCT FROM derived_category
