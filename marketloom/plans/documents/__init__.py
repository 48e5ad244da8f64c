"""Jobs that load and profile exported document collections."""
