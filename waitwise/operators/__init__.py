"""DataFrame -> DataFrame operators: cleaning, features, reports, forecasts."""
