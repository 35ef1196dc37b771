WITH v AS (
  SELECT turbine_id, datetime, lv_activepower_kw FROM current_readings
  WHERE lv_activepower_kw IS NOT NULL AND NOT isnan(lv_activepower_kw)
), q AS (
  SELECT turbine_id, quantile_disc(lv_activepower_kw, 0.25) AS q1, quantile_disc(lv_activepower_kw, 0.75) AS q3
  FROM v GROUP BY turbine_id
)
SELECT v.turbine_id, v.datetime, v.lv_activepower_kw, q.q1, q.q3,
       q.q1 - 1.5 * (q.q3 - q.q1) AS low_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS high_fence
FROM v JOIN q USING (turbine_id)
WHERE v.lv_activepower_kw < q.q1 - 1.5 * (q.q3 - q.q1) OR v.lv_activepower_kw > q.q3 + 1.5 * (q.q3 - q.q1)
