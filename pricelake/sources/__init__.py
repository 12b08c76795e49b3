"""Scans and sinks: delivered tables, the member CSV, the price lake,
stored listing pages and published warehouse tables."""
