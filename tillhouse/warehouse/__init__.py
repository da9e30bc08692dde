"""The star schema as typed warehouse tables with declared constraints, and the reporting views over it."""
