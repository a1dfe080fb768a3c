-- Stored rows per table.
SELECT 'feed_messages' AS table_name, count(*)::BIGINT AS row_count FROM feed_messages
UNION ALL SELECT 'bronze_admissions', count(*)::BIGINT FROM bronze_admissions
UNION ALL SELECT 'bronze_bed_events', count(*)::BIGINT FROM bronze_bed_events
UNION ALL SELECT 'bronze_diagnoses', count(*)::BIGINT FROM bronze_diagnoses
