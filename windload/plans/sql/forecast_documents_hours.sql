-- Forecast hours with the unit system of their document; the first listing of an hour counts.
SELECT h.*, d.unit_group
FROM forecast_hours h JOIN (SELECT DISTINCT doc_id, unit_group FROM forecast_docs) d USING (doc_id)
WHERE h."timestamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY h.doc_id, h."timestamp" ORDER BY day_index, hour_index) = 1
