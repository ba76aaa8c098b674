"""Inputs and outputs: raw table scans, file ingestion, table storage, JDBC."""
