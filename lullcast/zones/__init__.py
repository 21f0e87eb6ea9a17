"""Bidding zone links and cross-zone analyses."""
