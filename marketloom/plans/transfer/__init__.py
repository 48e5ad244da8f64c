"""Transfer tables between data stores with full, partial or incremental loads, and conform them to stricter targets."""
