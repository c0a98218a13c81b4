SELECT incident_id, count(*) AS deliveries,
       arg_min(receipt_id, (attempted_at, receipt_id)) AS first_receipt_id,
       arg_max(receipt_id, (attempted_at, receipt_id)) AS last_receipt_id
FROM delivery_receipts WHERE receipt_id IS NOT NULL
GROUP BY incident_id HAVING count(*) >= 2
