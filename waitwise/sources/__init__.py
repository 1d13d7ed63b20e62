"""Landing tables and release-file parsing."""
