"""Weather API responses per city: observations, daily and hourly forecasts, forecast accuracy."""
