"""Readers and writers for input tables, landing directories, stored tables, CSV, JSON and XML."""
