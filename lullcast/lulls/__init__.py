"""Observed and forecast periods of low wind and solar output."""
