-- Bed utilization, newest day first, fullest ward first.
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
), bed_kpi AS (
    SELECT CAST(event_ts AS DATE) AS report_date, ward,
           count(DISTINCT bed_id)::BIGINT AS total_beds,
           sum(is_occupied)::BIGINT AS occupied_count,
           round(sum(is_occupied)::DOUBLE * 100.0 / nullif(count(bed_id), 0)::DOUBLE, 1) AS utilization_pct,
           count(DISTINCT CASE WHEN status = 'AVAILABLE' THEN bed_id END)::BIGINT AS available_beds
    FROM beds GROUP BY 1, 2
)
SELECT * FROM bed_kpi
ORDER BY report_date DESC NULLS LAST, utilization_pct DESC NULLS LAST, ward ASC NULLS LAST
