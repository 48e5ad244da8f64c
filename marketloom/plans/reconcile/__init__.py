"""Reconcile the warehouse against its sources and repair mismatches."""
