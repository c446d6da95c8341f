"""Plans that run the daily and hourly jobs over all available source data."""
