"""Ingest landing files: CSV uploads, sheets exported from workbooks, and OCR text."""
