-- Bed event facts: first-loaded copy per event, parsed time, occupied flag.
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
)
SELECT * FROM beds
