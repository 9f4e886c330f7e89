"""Composite jobs: silver, gold, publish, full refresh, incremental merge, dashboards."""
