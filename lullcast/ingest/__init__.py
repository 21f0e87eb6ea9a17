"""Ingestion of forecast payloads and generation reports into the landing layer."""
