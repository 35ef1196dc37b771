SELECT s.turbine_id, s.window_start, s.feature, s.label, m.intercept + m.slope * s.feature AS prediction
FROM train_test_split_hours s JOIN linear_power_model m USING (turbine_id)
WHERE s.split = 'test' AND m.slope IS NOT NULL
