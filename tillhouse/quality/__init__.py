"""Data quality checks on pipeline inputs and outputs. They report findings and never fail a job."""
