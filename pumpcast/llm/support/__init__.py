"""Shared operator utilities: executor-side array kernels, and row and column helpers."""
