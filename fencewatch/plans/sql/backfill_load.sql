-- Rows of valid polls updated 2024-03-01 to 2024-03-12, the last landed per id, merged with loaded_at 2024-03-13.
WITH feed AS (
  -- Rows of status-200 polls; a field missing from the poll's header reads as NULL.
  SELECT r.poll_id, r.row_no, p.feed_id, p.requested_at, p.landed_at,
       CASE WHEN list_contains(p.fields, 'incident_id') THEN r.incident_id END AS incident_id,
       CASE WHEN list_contains(p.fields, 'case_number') THEN r.case_number END AS case_number,
       CASE WHEN list_contains(p.fields, 'incident_datetime') THEN r.incident_datetime END AS incident_datetime,
       CASE WHEN list_contains(p.fields, 'incident_type_primary') THEN r.incident_type_primary END AS incident_type_primary,
       CASE WHEN list_contains(p.fields, 'incident_description') THEN r.incident_description END AS incident_description,
       CASE WHEN list_contains(p.fields, 'clearance_type') THEN r.clearance_type END AS clearance_type,
       CASE WHEN list_contains(p.fields, 'address_1') THEN r.address_1 END AS address_1,
       CASE WHEN list_contains(p.fields, 'address_2') THEN r.address_2 END AS address_2,
       CASE WHEN list_contains(p.fields, 'city') THEN r.city END AS city,
       CASE WHEN list_contains(p.fields, 'state') THEN r.state END AS state,
       CASE WHEN list_contains(p.fields, 'zip') THEN r.zip END AS zip,
       CASE WHEN list_contains(p.fields, 'country') THEN r.country END AS country,
       CASE WHEN list_contains(p.fields, 'latitude') THEN r.latitude END AS latitude,
       CASE WHEN list_contains(p.fields, 'longitude') THEN r.longitude END AS longitude,
       CASE WHEN list_contains(p.fields, 'created_at') THEN r.created_at END AS created_at,
       CASE WHEN list_contains(p.fields, 'updated_at') THEN r.updated_at END AS updated_at,
       CASE WHEN list_contains(p.fields, 'location') THEN r.location END AS location,
       CASE WHEN list_contains(p.fields, 'hour_of_day') THEN r.hour_of_day END AS hour_of_day,
       CASE WHEN list_contains(p.fields, 'day_of_week') THEN r.day_of_week END AS day_of_week,
       CASE WHEN list_contains(p.fields, 'parent_incident_type') THEN r.parent_incident_type END AS parent_incident_type
  FROM feed_rows r
  JOIN (SELECT poll_id, feed_id, requested_at, landed_at,
               list_transform(regexp_extract_all(coalesce(fields_header, ''), '"([^"]*)"', 1), lambda x: trim(x)) AS fields
        FROM feed_polls WHERE status_code = 200) p USING (poll_id)
),
flags AS (
  SELECT feed.*,
         CASE WHEN regexp_full_match(incident_id, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(incident_id) AS BIGINT) END AS k,
         incident_id IS NULL AS null_key,
         (incident_id IS NOT NULL AND (CASE WHEN regexp_full_match(incident_id, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(incident_id) AS BIGINT) END) IS NULL) AS bad_key,
         ((incident_datetime IS NOT NULL AND (CASE WHEN regexp_full_match(incident_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(replace(incident_datetime, 'T', ' ') AS TIMESTAMP) END) IS NULL) OR (created_at IS NOT NULL AND (CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) OR (updated_at IS NOT NULL AND (CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(replace(updated_at, 'T', ' ') AS TIMESTAMP) END) IS NULL)) AS bad_time,
         ((latitude IS NOT NULL AND (CASE WHEN regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?') AND length(regexp_extract(latitude, '\.([0-9]*)$', 1)) <= 15 THEN try_cast(latitude AS DECIMAL(18,15)) END) IS NULL)
          OR (longitude IS NOT NULL AND (CASE WHEN regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?') AND length(regexp_extract(longitude, '\.([0-9]*)$', 1)) <= 15 THEN try_cast(longitude AS DECIMAL(18,15)) END) IS NULL)
          OR (hour_of_day IS NOT NULL AND (CASE WHEN regexp_full_match(hour_of_day, '[+-]?[0-9]+') THEN try_cast(hour_of_day AS INTEGER) END) IS NULL)) AS bad_number
  FROM feed
),
repeated AS (
  SELECT poll_id, k, count(*) AS n FROM flags WHERE k IS NOT NULL
  GROUP BY poll_id, k HAVING count(DISTINCT row_no) > 1
),
bad AS (
  SELECT poll_id FROM flags WHERE null_key OR bad_key OR bad_time OR bad_number
  UNION SELECT poll_id FROM repeated
),
valid AS (SELECT poll_id FROM feed_polls WHERE status_code = 200 AND poll_id NOT IN (SELECT poll_id FROM bad)),
loads AS (
  SELECT DISTINCT ON (poll_id, row_no) poll_id, row_no, landed_at AS _landed, CASE WHEN regexp_full_match(incident_id, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(incident_id) AS BIGINT) END AS incident_id, case_number,
         CASE WHEN regexp_full_match(incident_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(replace(incident_datetime, 'T', ' ') AS TIMESTAMP) END AS incident_datetime, incident_type_primary, incident_description, clearance_type,
         address_1, address_2, city, state, zip, country,
         CASE WHEN regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?') AND length(regexp_extract(latitude, '\.([0-9]*)$', 1)) <= 15 THEN try_cast(latitude AS DECIMAL(18,15)) END AS latitude, CASE WHEN regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?') AND length(regexp_extract(longitude, '\.([0-9]*)$', 1)) <= 15 THEN try_cast(longitude AS DECIMAL(18,15)) END AS longitude,
         CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(replace(created_at, 'T', ' ') AS TIMESTAMP) END AS created_at, CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS updated_at,
         CASE WHEN (CASE WHEN regexp_full_match(latitude, '[+-]?[0-9]+(\.[0-9]+)?') AND length(regexp_extract(latitude, '\.([0-9]*)$', 1)) <= 15 THEN try_cast(latitude AS DECIMAL(18,15)) END) IS NOT NULL AND (CASE WHEN regexp_full_match(longitude, '[+-]?[0-9]+(\.[0-9]+)?') AND length(regexp_extract(longitude, '\.([0-9]*)$', 1)) <= 15 THEN try_cast(longitude AS DECIMAL(18,15)) END) IS NOT NULL
              THEN {'x': CAST(longitude AS DOUBLE), 'y': CAST(latitude AS DOUBLE)} END AS location,
         CASE WHEN regexp_full_match(hour_of_day, '[+-]?[0-9]+') THEN try_cast(hour_of_day AS INTEGER) END AS hour_of_day, day_of_week, parent_incident_type,
         TIMESTAMP '2024-03-13 00:00:00' AS loaded_at, latitude AS latitude_text, longitude AS longitude_text
  FROM feed WHERE poll_id IN (SELECT poll_id FROM valid) AND CAST(CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-03-12'
),
ranked AS (
  SELECT * EXCLUDE (poll_id, row_no, _landed),
         row_number() OVER (PARTITION BY incident_id ORDER BY _landed DESC, poll_id DESC) AS rn
  FROM loads
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
UNION ALL BY NAME
SELECT * FROM incident_state WHERE incident_id NOT IN (SELECT incident_id FROM loads)
