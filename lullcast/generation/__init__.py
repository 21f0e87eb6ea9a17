"""Hourly views of actual generation and its capacity factors."""
