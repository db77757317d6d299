"""Baselines and forecasts learned from the facts.

A model is stored as a small table of its parameters and applied as a plain column expression, so
scoring stays in generated code and needs nothing but SQL.
"""
