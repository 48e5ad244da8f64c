"""Import, gap filling and factor computation for economic indicator and quote time series."""
