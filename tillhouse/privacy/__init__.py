"""Data protection: sales pseudonymisation, erasure requests and PII audits of published tables."""
