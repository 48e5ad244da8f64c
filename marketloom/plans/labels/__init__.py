"""Brand and category labeling: lookup tables, correction sheets, backfills and downstream jobs."""
