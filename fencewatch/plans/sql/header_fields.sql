-- Field names of each non-NULL response header, position from 1.
SELECT poll_id, CAST(pos AS INTEGER) AS position, trim(name) AS field_name
FROM (
  SELECT poll_id,
         unnest(regexp_extract_all(fields_header, '"([^"]*)"', 1)) AS name,
         unnest(range(1, len(regexp_extract_all(fields_header, '"([^"]*)"', 1)) + 1)) AS pos
  FROM feed_polls WHERE fields_header IS NOT NULL
)
