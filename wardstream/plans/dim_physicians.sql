-- Per physician: distinct patients and wards, first and last admission time text.
SELECT physician_id,
       count(DISTINCT patient_id)::BIGINT AS total_patients_treated,
       count(DISTINCT ward)::BIGINT AS wards_worked_in,
       min(admit_timestamp) AS first_activity,
       max(admit_timestamp) AS last_activity
FROM bronze_admissions
GROUP BY physician_id
