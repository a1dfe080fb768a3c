-- Rows, ids, repeats, identical rows and unusable event times per landing table.
SELECT 'bronze_admissions' AS table_name,
       count(*)::BIGINT AS total_rows,
       count(DISTINCT CASE WHEN event_id <> 'None' THEN event_id END)::BIGINT AS distinct_event_ids,
       count(*) FILTER (WHERE event_id IS NULL OR event_id = 'None')::BIGINT AS missing_event_ids,
       (count(*) - count(DISTINCT CASE WHEN event_id <> 'None' THEN event_id END)
         - count(*) FILTER (WHERE event_id IS NULL OR event_id = 'None'))::BIGINT AS repeated_event_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_admissions)))::BIGINT AS identical_rows,
       count(*) FILTER (WHERE admit_timestamp IS NULL OR admit_timestamp = 'None')::BIGINT AS missing_times,
       count(*) FILTER (WHERE NOT (admit_timestamp IS NULL OR admit_timestamp = 'None')
         AND (NOT regexp_full_match(admit_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              OR try_cast(replace(admit_timestamp, 'T', ' ') AS TIMESTAMP) IS NULL))::BIGINT AS unparseable_times
FROM bronze_admissions
UNION ALL
SELECT 'bronze_bed_events' AS table_name,
       count(*)::BIGINT AS total_rows,
       count(DISTINCT CASE WHEN event_id <> 'None' THEN event_id END)::BIGINT AS distinct_event_ids,
       count(*) FILTER (WHERE event_id IS NULL OR event_id = 'None')::BIGINT AS missing_event_ids,
       (count(*) - count(DISTINCT CASE WHEN event_id <> 'None' THEN event_id END)
         - count(*) FILTER (WHERE event_id IS NULL OR event_id = 'None'))::BIGINT AS repeated_event_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_bed_events)))::BIGINT AS identical_rows,
       count(*) FILTER (WHERE event_timestamp IS NULL OR event_timestamp = 'None')::BIGINT AS missing_times,
       count(*) FILTER (WHERE NOT (event_timestamp IS NULL OR event_timestamp = 'None')
         AND (NOT regexp_full_match(event_timestamp, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              OR try_cast(replace(event_timestamp, 'T', ' ') AS TIMESTAMP) IS NULL))::BIGINT AS unparseable_times
FROM bronze_bed_events
UNION ALL
SELECT 'bronze_diagnoses' AS table_name,
       count(*)::BIGINT AS total_rows,
       count(DISTINCT CASE WHEN event_id <> 'None' THEN event_id END)::BIGINT AS distinct_event_ids,
       count(*) FILTER (WHERE event_id IS NULL OR event_id = 'None')::BIGINT AS missing_event_ids,
       (count(*) - count(DISTINCT CASE WHEN event_id <> 'None' THEN event_id END)
         - count(*) FILTER (WHERE event_id IS NULL OR event_id = 'None'))::BIGINT AS repeated_event_rows,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM bronze_diagnoses)))::BIGINT AS identical_rows,
       count(*) FILTER (WHERE recorded_at IS NULL OR recorded_at = 'None')::BIGINT AS missing_times,
       count(*) FILTER (WHERE NOT (recorded_at IS NULL OR recorded_at = 'None')
         AND (NOT regexp_full_match(recorded_at, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              OR try_cast(replace(recorded_at, 'T', ' ') AS TIMESTAMP) IS NULL))::BIGINT AS unparseable_times
FROM bronze_diagnoses
