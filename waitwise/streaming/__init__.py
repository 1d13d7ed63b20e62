"""Incremental and streaming loads of release landings."""
