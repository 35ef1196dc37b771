SELECT r.turbine_id, r.source_file, r.line_no, r.ingested_at, r.date_time, r.wind_speed_ms,
       CASE WHEN r.wind_speed_ms < coalesce(t.cut_in_ms, 3.0) AND NOT isnan(r.wind_speed_ms) THEN 0.0
            ELSE r.lv_activepower_kw END AS lv_activepower_kw
FROM scada_readings r LEFT JOIN turbines t USING (turbine_id)
