"""Composed jobs over the landing tables and the scheduled refresh."""
