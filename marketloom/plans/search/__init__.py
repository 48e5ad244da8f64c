"""Documents, filter lists, metadata and checks for search indexes built from the labelled summary."""
