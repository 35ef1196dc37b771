WITH pop AS (
  SELECT site_id, wind_speed_ms_hourly_avg AS v FROM forecast_hours WHERE wind_speed_ms_hourly_avg IS NOT NULL
), st AS (
  SELECT site_id, min(v) AS lo, max(v) AS hi, CASE WHEN max(v) > min(v) THEN 20 ELSE 1 END AS nb FROM pop GROUP BY site_id
), bins AS (
  SELECT site_id, lo, hi, nb, (hi - lo) / nb AS width, unnest(range(1, nb + 1)) AS bin FROM st
), edges AS (
  SELECT *, lo + (bin - 1) * width AS bin_low, CASE WHEN bin = nb THEN hi ELSE lo + bin * width END AS bin_high FROM bins
)
SELECT e.site_id, CAST(e.bin AS INTEGER) AS bin, e.bin_low, e.bin_high,
       (SELECT count(*) FROM pop p WHERE p.site_id = e.site_id
          AND p.v >= e.bin_low AND (p.v < e.bin_high OR (e.bin = e.nb AND p.v <= e.bin_high))) AS n
FROM edges e
