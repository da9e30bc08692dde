"""Readers for raw exports and landing files, and table storage that lets interrupted jobs be rerun safely."""
