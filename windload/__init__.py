"""windload: wind-turbine telemetry analytics and power forecasting on Spark.

The package turns raw 10-minute SCADA readings of a turbine fleet into cleaned,
gap-free and hourly tables, profiles their quality, fits wind-to-power models
per turbine and scores weather forecasts, in batch or as a stream.

Every operator is a plain function over DataFrames, keyed by turbine, so the
work is spread by Spark's shuffles rather than done on the driver.
"""

from windload.spec import MEASURES, TurbineSpec, DEFAULT_SPEC

__all__ = ["MEASURES", "TurbineSpec", "DEFAULT_SPEC"]
