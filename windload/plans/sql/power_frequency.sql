SELECT turbine_id, CAST(round(lv_activepower_kw) AS BIGINT) AS bucket, count(*) AS n_readings
FROM scada_readings WHERE lv_activepower_kw IS NOT NULL AND NOT isnan(lv_activepower_kw)
GROUP BY 1, 2
