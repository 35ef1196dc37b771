"""Constants of the data model.

The four measures of a SCADA reading, the export time format and the turbine
limits used when the register does not give a turbine's own values.
"""

from __future__ import annotations

from dataclasses import dataclass

# The four measures of a reading, in export order.
MEASURES = (
    "lv_activepower_kw",
    "wind_speed_ms",
    "theoretical_power_curve_kwh",
    "wind_direction",
)

POWER = "lv_activepower_kw"
WIND = "wind_speed_ms"
THEORETICAL = "theoretical_power_curve_kwh"
DIRECTION = "wind_direction"

# Reading times are exported day first, with no zone: "31 01 2024 23:50".
READING_TIME_PATTERN = r"^[0-9]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}\z"

# Raw export headers and the bronze names they clean to.
RAW_HEADERS = (
    "Date/Time",
    "LV ActivePower (kW)",
    "Wind Speed (m/s)",
    "Theoretical Power Curve (KWh)",
    "Wind Direction (°)",
)
UPLOAD_COLUMNS = ("datetime",) + MEASURES


@dataclass(frozen=True)
class TurbineSpec:
    """Fallback turbine limits and the series cadence.

    cut_in_ms and cut_out_ms bound the operating range, rated_kw caps power
    when the register has no rating, step_s is the reading cadence.
    """

    cut_in_ms: float = 3.0
    cut_out_ms: float = 25.0
    rated_kw: float = 4000.0
    step_s: int = 600
    hour_s: int = 3600

    @property
    def slots_per_hour(self) -> int:
        return self.hour_s // self.step_s

    @property
    def slots_per_day(self) -> int:
        return 86400 // self.step_s


DEFAULT_SPEC = TurbineSpec()
