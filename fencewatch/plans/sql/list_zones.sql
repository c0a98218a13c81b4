-- Name and rings of every zone.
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
)
SELECT zone_name, rings FROM zones
