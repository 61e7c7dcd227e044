"""Readers and writers for the data directory, topic, stored tables and exports."""
