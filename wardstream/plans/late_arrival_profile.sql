-- Per landing table and event day: rows, rows landed over a day late, longest delay in hours.
SELECT 'bronze_admissions' AS table_name, CAST(t AS DATE) AS event_date,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(t) > 86400000000)::BIGINT AS late_rows,
       max(epoch_us(loaded_at) - epoch_us(t)) / 3600000000.0 AS max_delay_hours
FROM (
    SELECT loaded_at,
           CASE WHEN regexp_full_match(admit_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(replace(admit_timestamp, 'T', ' ') AS TIMESTAMP) END AS t
    FROM bronze_admissions)
WHERE t IS NOT NULL
GROUP BY 1, 2
UNION ALL
SELECT 'bronze_bed_events' AS table_name, CAST(t AS DATE) AS event_date,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(t) > 86400000000)::BIGINT AS late_rows,
       max(epoch_us(loaded_at) - epoch_us(t)) / 3600000000.0 AS max_delay_hours
FROM (
    SELECT loaded_at,
           CASE WHEN regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(replace(event_timestamp, 'T', ' ') AS TIMESTAMP) END AS t
    FROM bronze_bed_events)
WHERE t IS NOT NULL
GROUP BY 1, 2
UNION ALL
SELECT 'bronze_diagnoses' AS table_name, CAST(t AS DATE) AS event_date,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(t) > 86400000000)::BIGINT AS late_rows,
       max(epoch_us(loaded_at) - epoch_us(t)) / 3600000000.0 AS max_delay_hours
FROM (
    SELECT loaded_at,
           CASE WHEN regexp_full_match(recorded_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_cast(replace(recorded_at, 'T', ' ') AS TIMESTAMP) END AS t
    FROM bronze_diagnoses)
WHERE t IS NOT NULL
GROUP BY 1, 2
