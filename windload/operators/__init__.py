"""DataFrame -> DataFrame operators over readings, series, layers and models."""
