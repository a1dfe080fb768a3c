-- Beds per ward at the end of each day, by each bed's last event up to then.
WITH kept AS (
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
    FROM kept
), known AS (
    SELECT * FROM beds
    WHERE bed_id <> 'None' AND status <> 'None' AND event_ts IS NOT NULL
), days AS (
    SELECT CAST(unnest(generate_series(min(event_ts)::DATE, max(event_ts)::DATE, INTERVAL 1 DAY)) AS DATE) AS report_date FROM known
), states AS (
    SELECT report_date, ward, status
    FROM days JOIN known ON event_ts::DATE <= report_date
    QUALIFY row_number() OVER (PARTITION BY report_date, bed_id ORDER BY event_ts DESC, event_id DESC NULLS LAST) = 1
)
SELECT report_date, ward, count(*) AS total_beds, count(*) FILTER (status = 'OCCUPIED') AS occupied_beds,
       floor(1000.0 * count(*) FILTER (status = 'OCCUPIED') / count(*) + 0.5) / 10 AS occupied_pct
FROM states GROUP BY ALL
