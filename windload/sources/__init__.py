"""Sources and sinks: landed tables, published layers, uploads and forecasts."""
