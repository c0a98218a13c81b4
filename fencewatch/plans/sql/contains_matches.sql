-- Incidents paired with every zone strictly containing the point of their stored decimal coordinates.
WITH features AS (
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
  SELECT row_number() OVER () AS pid, incident_id, incident_datetime, px, py, CAST(px * 4503599627370496.0 AS HUGEINT) AS qx, CAST(py * 4503599627370496.0 AS HUGEINT) AS qy
  FROM (SELECT incident_id, incident_datetime, CAST(CAST(longitude AS VARCHAR) AS DOUBLE) AS px, CAST(CAST(latitude AS VARCHAR) AS DOUBLE) AS py FROM incident_state) WHERE px IS NOT NULL AND py IS NOT NULL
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
SELECT p.incident_id, w.zone_name, p.incident_datetime FROM within w JOIN pts p USING (pid)
