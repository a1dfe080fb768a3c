-- Emergency stay statistics, newest day first.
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
), er_kpi AS (
    SELECT CAST(admit_ts AS DATE) AS report_date,
           count(*)::BIGINT AS er_admission_count,
           round(avg(length_of_stay_hours), 1) AS avg_los_hours,
           round(quantile_disc(length_of_stay_hours, 0.5), 1) AS median_los_hours,
           round(quantile_disc(length_of_stay_hours, 0.9), 1) AS p90_los_hours,
           count(*) FILTER (WHERE length_of_stay_hours > 24)::BIGINT AS long_stays_over_24h
    FROM facts WHERE is_er_admission AND admit_ts IS NOT NULL GROUP BY 1
)
SELECT * FROM er_kpi ORDER BY report_date DESC NULLS LAST
