SELECT turbine_id, min(v) AS min, quantile_disc(v, 0.25) AS q1, quantile_disc(v, 0.5) AS median,
       quantile_disc(v, 0.75) AS q3, max(v) AS max
FROM (SELECT turbine_id, lv_activepower_kw AS v FROM scada_readings
      WHERE lv_activepower_kw IS NOT NULL AND NOT isnan(lv_activepower_kw))
GROUP BY turbine_id
