WITH m AS (
  SELECT incident_id,
         'https://maps.example.com/search/?api=1&query=' || coalesce(latitude_text, 'None') || ',' || coalesce(longitude_text, 'None') AS long_url
  FROM incident_state
),
best AS (
  SELECT long_url, arg_min(short_url, (-epoch_us(fetched_at), short_url)) AS short_url
  FROM short_links WHERE short_url IS NOT NULL GROUP BY long_url
)
SELECT m.incident_id, m.long_url, coalesce(b.short_url, m.long_url) AS link
FROM m LEFT JOIN best b USING (long_url)
