"""Plain SQL statements of what several jobs return, for cross-checking in DuckDB.

Each statement reads the landed tables as views under their own names. A
statement may use another job's result by name; its text is then placed in
front as a common table expression.
"""

from __future__ import annotations

from importlib import resources

# Jobs whose statement reads another job's result, with the names it uses.
USES = {
    "parse_reading_times": ["parsed_readings"],
    "validate_readings": ["parsed_readings"],
    "late_arrivals": ["parsed_readings"],
    "stream_hourly_energy": ["parsed_readings"],
    "duplicate_readings": ["parsed_readings"],
    "reading_counts": ["parsed_readings"],
    "turbine_time_bounds": ["parsed_readings"],
    "turbine_time_grid": ["turbine_time_bounds"],
    "densify_readings": ["turbine_time_grid", "current_readings"],
    "impute_median_measures": ["current_readings"],
    "wind_power_density_10min": ["current_readings"],
    "power_outliers": ["current_readings"],
    "power_curve_deviation": ["current_readings"],
    "turbine_data_availability": ["current_readings"],
    "first_readings_per_turbine": ["current_readings"],
    "sorted_readings": ["current_readings"],
    "neighbor_readings": ["current_readings"],
    "neighbor_interpolation": ["neighbor_readings"],
    "gap_runs": ["densify_readings"],
    "silver_fill_counts": ["parsed_readings", "build_silver"],
    "build_gold": ["build_silver"],
    "build_gold_operating": ["build_gold"],
    "site_hourly_energy": ["build_gold"],
    "turbine_monthly_capacity_factor": ["build_gold"],
    "train_test_split_hours": ["build_gold"],
    "linear_power_model": ["train_test_split_hours"],
    "linear_test_predictions": ["train_test_split_hours", "linear_power_model"],
    "linear_model_metrics": ["linear_test_predictions"],
    "fleet_linear_power_model": ["train_test_split_hours"],
    "compare_to_theoretical": ["build_silver", "build_gold", "linear_power_model"],
    "wind_power_density_hourly": ["build_gold"],
    "forecast_documents": ["forecast_days"],
    "forecast_hours": ["forecast_days"],
    "latest_forecast_hours": ["forecast_hours"],
    "forecast_operating_hours": ["latest_forecast_hours"],
    "score_forecast_linear": ["forecast_operating_hours", "linear_power_model"],
    "forecast_site_daily_energy": ["score_forecast_linear"],
    "forecast_wind_error": ["latest_forecast_hours", "build_gold"],
    "forecast_wind_histogram": ["forecast_hours"],
    "stuck_wind_runs": ["current_readings"],
    "linear_gap_fill": ["turbine_time_grid", "current_readings"],
    "empirical_power_curve": ["current_readings"],
    "curtailment_hours": ["current_readings"],
    "forecast_power_accuracy": ["forecast_documents_hours", "build_gold", "linear_power_model"],
    "farm_load_forecast_ranges": ["forecast_hours", "forecast_documents_hours", "build_gold", "linear_power_model"],
    "day_ahead_imbalances": ["forecast_hours", "build_gold", "linear_power_model"],
    "forecast_documents_hours": ["forecast_hours"],
    "monthly_energy_restatements": ["parsed_readings"],
    "outage_energy_losses": ["gap_runs", "current_readings"],
    "walk_forward_power_errors": ["train_test_split_hours"],
}


def _text(name: str) -> str:
    return resources.files("windload.plans").joinpath("sql", f"{name}.sql").read_text()


def available() -> list[str]:
    folder = resources.files("windload.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The self-contained SQL of a job, with the statements it uses in front."""
    body = _text(name)
    uses = USES.get(name, [])
    if not uses:
        return body
    ctes = ",\n".join(f"{u} AS (\n{statement(u)}\n)" for u in uses)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
