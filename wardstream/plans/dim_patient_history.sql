-- Runs of equal demographics per patient, in order of admission.
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (
            PARTITION BY event_id ORDER BY loaded_at, source_offset, raw_json,
                patient_id, patient_name, age, gender, ward, admit_timestamp, discharge_ts, diagnosis_code, physician_id, insurance_type) AS rn
        FROM bronze_admissions)
    WHERE rn = 1
), timed AS (
    SELECT event_id, nullif(patient_id, 'None') AS patient_id, nullif(patient_name, 'None') AS patient_name, age,
           nullif(gender, 'None') AS gender, nullif(insurance_type, 'None') AS insurance_type,
           CASE WHEN regexp_full_match(admit_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(replace(admit_timestamp, 'T', ' ') AS TIMESTAMP) END AS admit_ts
    FROM kept
), marked AS (
    SELECT *, row_number() OVER w = 1
              OR patient_name IS DISTINCT FROM lag(patient_name) OVER w OR age IS DISTINCT FROM lag(age) OVER w
              OR gender IS DISTINCT FROM lag(gender) OVER w OR insurance_type IS DISTINCT FROM lag(insurance_type) OVER w AS begins
    FROM timed WHERE patient_id IS NOT NULL AND admit_ts IS NOT NULL
    WINDOW w AS (PARTITION BY patient_id ORDER BY admit_ts, event_id NULLS FIRST)
), numbered AS (
    SELECT *, CAST(sum(begins::INT) OVER (PARTITION BY patient_id ORDER BY admit_ts, event_id NULLS FIRST ROWS UNBOUNDED PRECEDING) AS INT) AS version
    FROM marked
), versions AS (
    SELECT patient_id, version, patient_name, age, gender, insurance_type, min(admit_ts) AS valid_from, count(*) AS admissions
    FROM numbered GROUP BY ALL
)
SELECT patient_id, version, patient_name, age, gender, insurance_type, valid_from,
       lead(valid_from) OVER w AS valid_to, lead(version) OVER w IS NULL AS is_current, admissions
FROM versions WINDOW w AS (PARTITION BY patient_id ORDER BY version)
