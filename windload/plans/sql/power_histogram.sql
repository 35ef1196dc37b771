WITH pop AS (
  SELECT turbine_id, lv_activepower_kw AS v FROM scada_readings
  WHERE wind_speed_ms > 2 AND wind_speed_ms < 26 AND NOT isnan(wind_speed_ms)
    AND lv_activepower_kw IS NOT NULL AND NOT isnan(lv_activepower_kw)
), st AS (
  SELECT turbine_id, min(v) AS lo, max(v) AS hi, CASE WHEN max(v) > min(v) THEN 10 ELSE 1 END AS nb
  FROM pop GROUP BY turbine_id
), w AS (SELECT *, (hi - lo) / nb AS width FROM st
), bins AS (
  SELECT turbine_id, lo, hi, width, nb, unnest(range(1, nb + 1)) AS bin FROM w
), edges AS (
  SELECT *, lo + (bin - 1) * width AS bin_low,
         CASE WHEN bin = nb THEN hi ELSE lo + bin * width END AS bin_high FROM bins
)
SELECT e.turbine_id, CAST(e.bin AS INTEGER) AS bin, e.bin_low, e.bin_high,
       (SELECT count(*) FROM pop p WHERE p.turbine_id = e.turbine_id
          AND p.v >= e.bin_low AND (p.v < e.bin_high OR (e.bin = e.nb AND p.v <= e.bin_high))) AS n
FROM edges e
