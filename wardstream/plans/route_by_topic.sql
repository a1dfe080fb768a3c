-- The feed each bus message's topic names, or NULL.
SELECT topic, "partition", "offset",
       CASE topic
           WHEN 'hospital.admissions' THEN 'admissions'
           WHEN 'hospital.bed_events' THEN 'bed_events'
           WHEN 'hospital.diagnoses' THEN 'diagnoses'
       END AS feed
FROM feed_messages
