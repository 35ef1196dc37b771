SELECT doc_id, site_id, requested_at, is_valid,
       CAST(json_array_length(days) AS INTEGER) AS n_days,
       CASE WHEN days IS NOT NULL THEN CAST(coalesce((
         SELECT sum(CASE WHEN json_type(x, '$.hours') = 'ARRAY' THEN json_array_length(x, '$.hours') ELSE 0 END)
         FROM (SELECT unnest(json_extract(days, '$[*]')) AS x)), 0) AS INTEGER) END AS n_hours
FROM forecast_days
