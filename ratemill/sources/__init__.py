"""Data sources and sinks: input tables, the rate provider, the raw zone and stored tables."""
