-- Current readings: one per turbine and exactly parsed UTC time, latest load wins.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_matches(date_time, '^[0-9]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}$')
              THEN try_strptime(date_time, '%d %m %Y %H:%M') END AS dt
  FROM scada_readings
)
SELECT turbine_id, dt AS datetime, lv_activepower_kw, wind_speed_ms, theoretical_power_curve_kwh,
       wind_direction, source_file, line_no, ingested_at,
       count(*) OVER (PARTITION BY turbine_id, dt) AS n_copies
FROM parsed
WHERE dt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY turbine_id, dt
                           ORDER BY ingested_at DESC, source_file DESC, line_no DESC) = 1
