-- How long beds stand between a patient leaving and being available again, by day and ward of the end.
WITH first_copy AS (
  SELECT * FROM bronze_bed_events
  QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY loaded_at, source_offset, raw_json, bed_id NULLS LAST, ward NULLS LAST, status NULLS LAST, patient_id NULLS LAST, event_timestamp NULLS LAST) = 1
), events AS (
  SELECT event_id, bed_id, ward, status,
    CASE WHEN regexp_full_match(event_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN TRY_CAST(event_timestamp AS TIMESTAMP) END AS ts
  FROM first_copy WHERE bed_id <> 'None' AND status <> 'None'
), ordered AS (
  SELECT *, row_number() OVER w AS n, lag(status) OVER w AS before
  FROM events WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY bed_id ORDER BY ts, event_id NULLS FIRST)
), starts AS (
  SELECT * FROM ordered WHERE before = 'OCCUPIED' AND status <> 'OCCUPIED'
), ends AS (
  SELECT s.bed_id, s.ts AS start_ts, s.n AS start_n, min(e.n) AS end_n
  FROM starts s JOIN ordered e ON e.bed_id = s.bed_id AND e.n >= s.n AND e.status IN ('AVAILABLE', 'OCCUPIED')
  GROUP BY ALL
)
SELECT CAST(e.ts AS DATE) AS report_date, e.ward, count(*) AS turnarounds,
  sum(epoch_us(e.ts) - epoch_us(s.start_ts)) / count(*) / 3.6e9 AS avg_hours,
  max(epoch_us(e.ts) - epoch_us(s.start_ts)) / 3.6e9 AS longest_hours
FROM ends s JOIN ordered e ON e.bed_id = s.bed_id AND e.n = s.end_n
WHERE e.status = 'AVAILABLE'
GROUP BY ALL
