-- Forecast documents with their days array when the body is one JSON object holding one.
SELECT doc_id, site_id, requested_at, file_name, unit_group,
       coalesce(json_type(j) = 'OBJECT', false) AS is_valid,
       CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.days') = 'ARRAY' THEN json_extract(j, '$.days') END AS days
FROM (SELECT *, try_cast(body AS JSON) AS j FROM forecast_docs)
