"""Delivery-platform listings: keyword extracts, exports and backfills for months with sparse data."""
