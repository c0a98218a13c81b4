SELECT l.incident_id, l.case_number, l.sent_at FROM sent_ledger l
WHERE l.incident_id NOT IN (SELECT incident_id FROM incident_state)
  AND l.incident_id NOT IN (SELECT CASE WHEN regexp_full_match(incident_id, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(incident_id) AS BIGINT) END FROM feed_rows WHERE (CASE WHEN regexp_full_match(incident_id, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(incident_id) AS BIGINT) END) IS NOT NULL)
