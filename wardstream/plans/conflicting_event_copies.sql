-- Events landed more than once whose copies differ in message text.
SELECT 'bronze_admissions' AS table_name, event_id, count(*)::BIGINT AS copies,
       count(DISTINCT raw_json)::BIGINT AS versions,
       timezone('UTC', min(loaded_at)) AS first_loaded_at,
       timezone('UTC', max(loaded_at)) AS last_loaded_at
FROM bronze_admissions
WHERE event_id IS NOT NULL AND event_id <> 'None'
GROUP BY event_id
HAVING count(DISTINCT raw_json) >= 2
UNION ALL
SELECT 'bronze_bed_events' AS table_name, event_id, count(*)::BIGINT AS copies,
       count(DISTINCT raw_json)::BIGINT AS versions,
       timezone('UTC', min(loaded_at)) AS first_loaded_at,
       timezone('UTC', max(loaded_at)) AS last_loaded_at
FROM bronze_bed_events
WHERE event_id IS NOT NULL AND event_id <> 'None'
GROUP BY event_id
HAVING count(DISTINCT raw_json) >= 2
UNION ALL
SELECT 'bronze_diagnoses' AS table_name, event_id, count(*)::BIGINT AS copies,
       count(DISTINCT raw_json)::BIGINT AS versions,
       timezone('UTC', min(loaded_at)) AS first_loaded_at,
       timezone('UTC', max(loaded_at)) AS last_loaded_at
FROM bronze_diagnoses
WHERE event_id IS NOT NULL AND event_id <> 'None'
GROUP BY event_id
HAVING count(DISTINCT raw_json) >= 2
