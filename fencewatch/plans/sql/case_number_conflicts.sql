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
ids AS (
  SELECT case_number, incident_id FROM incident_state
  UNION
  SELECT case_number, CASE WHEN regexp_full_match(incident_id, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(incident_id) AS BIGINT) END FROM feed WHERE (CASE WHEN regexp_full_match(incident_id, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(incident_id) AS BIGINT) END) IS NOT NULL
)
SELECT case_number, count(*) AS ids, min(incident_id) AS min_incident_id, max(incident_id) AS max_incident_id
FROM ids WHERE case_number IS NOT NULL GROUP BY case_number HAVING count(*) >= 2
