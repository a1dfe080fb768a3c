-- Bus messages that cannot land, with the first reason that applies and the value bytes.
WITH m AS (
  SELECT topic, "partition", "offset", "value",
         CASE WHEN topic IN ('hospital.admissions', 'hospital.bed_events', 'hospital.diagnoses') THEN true ELSE false END AS known,
         try(decode("value")) AS txt
  FROM feed_messages
), c AS (
  SELECT *,
    CASE
      WHEN NOT known THEN 'unknown_topic'
      WHEN "value" IS NULL OR octet_length("value") = 0 THEN 'empty'
      WHEN txt IS NULL OR NOT coalesce(try(json_valid(txt)), false) OR json_type(txt) <> 'OBJECT' THEN 'malformed'
      WHEN json_type(txt, '$.age') IS NOT NULL AND json_type(txt, '$.age') <> 'NULL'
           AND NOT ((json_type(txt, '$.age') IN ('BIGINT', 'UBIGINT')
                     OR (json_type(txt, '$.age') = 'VARCHAR' AND regexp_full_match(json_extract_string(txt, '$.age'), '[+-]?[0-9]+')))
                    AND try_cast(json_extract_string(txt, '$.age') AS INTEGER) IS NOT NULL) THEN 'malformed'
    END AS reason
  FROM m
)
SELECT topic, "partition", "offset", reason, "value" FROM c WHERE reason IS NOT NULL
