"""Readers for the incident tables and the legacy CSV export."""
