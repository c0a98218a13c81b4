-- Every feature of every uploaded GeoJSON file with its type, name and properties.
WITH features AS (
  -- One row per element of each FeatureCollection's features array, numbered from 0.
  SELECT file_name, uploaded_at, CAST(i AS INTEGER) AS feature_no,
         json_extract(body, '$.features[' || i || ']') AS f
  FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.features') AS BIGINT))) AS i FROM boundary_files)
)
SELECT file_name, feature_no, json_extract_string(f, '$.geometry.type') AS geom_type,
       json_extract_string(f, '$.properties.name') AS name,
       coalesce(CAST(json_extract(f, '$.properties') AS MAP(VARCHAR, VARCHAR)), CAST(MAP {} AS MAP(VARCHAR, VARCHAR))) AS properties,
       uploaded_at
FROM features
