"""Analytical reports on weather and price data."""
