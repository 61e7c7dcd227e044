"""Spark jobs for a fleet of air quality sensors: ingestion, storage, dashboards, reports and models."""
