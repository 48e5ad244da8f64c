"""Incremental file streaming jobs. Each run resumes from its checkpoint, processes available files and stops."""
