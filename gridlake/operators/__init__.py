"""Reusable DataFrame operators for monitoring data."""
