-- Rows of the five cleaned tables: one per patient, per diagnosed patient, per physician, per event.
SELECT 'dim_patients' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT patient_id FROM bronze_admissions))::BIGINT AS row_count
UNION ALL
SELECT 'dim_diagnoses', (SELECT count(*) FROM (SELECT DISTINCT patient_id FROM bronze_diagnoses))::BIGINT
UNION ALL
SELECT 'dim_physicians', (SELECT count(*) FROM (SELECT DISTINCT physician_id FROM bronze_admissions))::BIGINT
UNION ALL
SELECT 'fact_admissions', (SELECT count(*) FROM (SELECT DISTINCT event_id FROM bronze_admissions))::BIGINT
UNION ALL
SELECT 'fact_bed_utilization', (SELECT count(*) FROM (SELECT DISTINCT event_id FROM bronze_bed_events))::BIGINT
