"""Structured Streaming jobs: light monitor, block alerts, ingestion rates, online dedupe, counter rates."""
