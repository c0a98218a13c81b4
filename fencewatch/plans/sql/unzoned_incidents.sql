-- Final-state incidents strictly inside no zone, with the reason.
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
         landed_at AS loaded_at, latitude AS latitude_text, longitude AS longitude_text
  FROM feed WHERE poll_id IN (SELECT poll_id FROM valid) AND CAST(CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') THEN try_cast(replace(updated_at, 'T', ' ') AS TIMESTAMP) END AS DATE) BETWEEN CAST(requested_at AS DATE) - 14 AND CAST(requested_at AS DATE) + 2
),
ranked AS (
  SELECT * EXCLUDE (poll_id, row_no, _landed),
         row_number() OVER (PARTITION BY incident_id ORDER BY _landed DESC, poll_id DESC) AS rn
  FROM loads
),
final AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
  UNION ALL BY NAME
  SELECT * FROM incident_state WHERE incident_id NOT IN (SELECT incident_id FROM loads)
),
features AS (
  -- One row per element of each FeatureCollection's features array, numbered from 0.
  SELECT file_name, uploaded_at, CAST(i AS INTEGER) AS feature_no,
         json_extract(body, '$.features[' || i || ']') AS f
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.features') AS BIGINT))) AS i FROM boundary_files)
),
shapes AS (
  -- Polygon rings as written; a LineString as one ring.  The name falls back to the file name.
  SELECT file_name, feature_no, uploaded_at,
         coalesce(nullif(json_extract_string(f, '$.properties.name'), ''), regexp_replace(file_name, '\.geojson$', '')) AS zone_name,
         json_extract_string(f, '$.geometry.type') AS geom_type,
         CASE json_extract_string(f, '$.geometry.type')
           WHEN 'Polygon' THEN CAST(json_extract(f, '$.geometry.coordinates') AS DOUBLE[][][])
           WHEN 'LineString' THEN [CAST(json_extract(f, '$.geometry.coordinates') AS DOUBLE[][])]
         END AS rings
  FROM features
),
boxed AS (
  SELECT *,
         CAST(list_sum(list_transform(rings, lambda r: len(r) - 1)) AS INTEGER) AS edge_count,
         list_min(list_transform(rings[1], lambda p: p[1])) AS xmin, list_max(list_transform(rings[1], lambda p: p[1])) AS xmax,
         list_min(list_transform(rings[1], lambda p: p[2])) AS ymin, list_max(list_transform(rings[1], lambda p: p[2])) AS ymax
  FROM shapes
),
zones AS (
  -- One Polygon per name: the latest upload wins, then the greater file name, then the later feature.
  SELECT zone_name, file_name, rings, xmin, xmax, ymin, ymax FROM (
    SELECT *, row_number() OVER (PARTITION BY zone_name ORDER BY uploaded_at DESC, file_name DESC, feature_no DESC) AS rn
    FROM boxed WHERE geom_type = 'Polygon')
  WHERE rn = 1
),
pts AS (
  SELECT row_number() OVER () AS pid, incident_id, incident_datetime, incident_type_primary, px, py, CAST(px * 4503599627370496.0 AS HUGEINT) AS qx, CAST(py * 4503599627370496.0 AS HUGEINT) AS qy
  FROM (SELECT incident_id, incident_datetime, incident_type_primary, location.x AS px, location.y AS py FROM final) WHERE px IS NOT NULL AND py IS NOT NULL
),
cand AS (
  SELECT p.*, z.zone_name, z.rings FROM pts p JOIN zones z
    ON p.px BETWEEN z.xmin AND z.xmax AND p.py BETWEEN z.ymin AND z.ymax
),
ring_rows AS (
  SELECT pid, zone_name, qx, qy, ring_no, rings[ring_no] AS ring
  FROM (SELECT *, unnest(range(1, CAST(len(rings) + 1 AS BIGINT))) AS ring_no FROM cand)
),
edges AS (
  SELECT pid, zone_name, ring_no, qx, qy,
         CAST(ring[i][1] * 4503599627370496.0 AS HUGEINT) AS x1, CAST(ring[i][2] * 4503599627370496.0 AS HUGEINT) AS y1, CAST(ring[i + 1][1] * 4503599627370496.0 AS HUGEINT) AS x2, CAST(ring[i + 1][2] * 4503599627370496.0 AS HUGEINT) AS y2
  FROM (SELECT *, unnest(range(1, CAST(len(ring) AS BIGINT))) AS i FROM ring_rows)
),
ring_tests AS (
  -- Exact integer orientation: on an edge or vertex, and the even-odd count of a ray towards +x.
  SELECT pid, zone_name, ring_no,
         bool_or((x2 - x1) * (qy - y1) - (y2 - y1) * (qx - x1) = 0
                 AND qx BETWEEN least(x1, x2) AND greatest(x1, x2)
                 AND qy BETWEEN least(y1, y2) AND greatest(y1, y2)) AS on_edge,
         sum(CASE WHEN (y1 > qy) <> (y2 > qy)
                   AND CASE WHEN y2 > y1 THEN (qx - x1) * (y2 - y1) < (qy - y1) * (x2 - x1)
                            ELSE (qx - x1) * (y2 - y1) > (qy - y1) * (x2 - x1) END
                  THEN 1 ELSE 0 END) % 2 = 1 AS inside
  FROM edges GROUP BY pid, zone_name, ring_no
),
within AS (
  SELECT pid, zone_name FROM ring_tests GROUP BY pid, zone_name
  HAVING bool_or(ring_no = 1 AND inside) AND NOT bool_or(ring_no > 1 AND inside) AND NOT bool_or(on_edge)
),
edge_pairs AS (
  SELECT pid, zone_name, bool_or((qx = x1 AND qy = y1) OR (qx = x2 AND qy = y2)) AS on_vertex
  FROM edges
  WHERE (x2 - x1) * (qy - y1) - (y2 - y1) * (qx - x1) = 0
    AND qx BETWEEN least(x1, x2) AND greatest(x1, x2) AND qy BETWEEN least(y1, y2) AND greatest(y1, y2)
  GROUP BY pid, zone_name
)
SELECT incident_id, CASE WHEN location IS NULL THEN 'no_location' ELSE 'outside' END AS reason FROM final f
WHERE f.location IS NULL OR f.incident_id NOT IN (SELECT p.incident_id FROM within w JOIN pts p USING (pid))
