SELECT r.turbine_id, r.source_file, r.line_no, r.ingested_at, r.date_time,
       CASE WHEN isnan(r.lv_activepower_kw) THEN NULL
            WHEN r.lv_activepower_kw < 0 THEN 0.0
            WHEN r.lv_activepower_kw > coalesce(t.rated_kw, 4000.0) THEN coalesce(t.rated_kw, 4000.0)
            ELSE r.lv_activepower_kw END AS lv_activepower_kw,
       coalesce(t.rated_kw, 4000.0) AS rated_kw_used
FROM scada_readings r LEFT JOIN turbines t USING (turbine_id)
