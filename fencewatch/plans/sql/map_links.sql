SELECT incident_id,
       'https://maps.example.com/search/?api=1&query=' || coalesce(latitude_text, 'None') || ',' || coalesce(longitude_text, 'None') AS long_url
FROM incident_state
