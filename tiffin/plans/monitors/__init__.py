"""Plans that run the streaming monitors over all available source data."""
