WITH fleet AS (
  SELECT turbine_id, site_id, coalesce(rated_kw, 4000.0) AS rated FROM turbines
), slots AS (
  SELECT g.*, f.site_id, f.rated, unnest(range(gap_start, gap_end + 1, 600)) AS slot FROM gap_runs g JOIN fleet f USING (turbine_id)
), shares AS (
  SELECT s.turbine_id, s.gap_start, s.slot, avg(least(greatest(c.lv_activepower_kw, 0.0), p.rated) / p.rated) AS share
  FROM slots s JOIN fleet p ON p.site_id = s.site_id AND p.turbine_id <> s.turbine_id AND p.rated > 0
  JOIN current_readings c ON c.turbine_id = p.turbine_id AND epoch(c.datetime) = s.slot
  WHERE c.lv_activepower_kw IS NOT NULL AND NOT isnan(c.lv_activepower_kw)
  GROUP BY ALL
)
SELECT g.turbine_id, g.gap_start, g.gap_end, g.n_slots, count(s.slot) AS n_estimated, any_value(f.rated) / 6 * sum(s.share) AS lost_energy_kwh
FROM gap_runs g JOIN fleet f USING (turbine_id) LEFT JOIN shares s ON s.turbine_id = g.turbine_id AND s.gap_start = g.gap_start
GROUP BY 1, 2, 3, 4
