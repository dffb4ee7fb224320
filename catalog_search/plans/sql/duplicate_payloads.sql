-- Payloads whose exact body arrived before under a smaller id.
SELECT p.payload_id, f.first_payload_id
FROM ingest_payloads p
JOIN (SELECT body, min(payload_id) AS first_payload_id FROM ingest_payloads GROUP BY body) f USING (body)
WHERE p.payload_id > f.first_payload_id
