"""Ingest weekly fuel prices into bronze from the workbooks linked on listing pages."""
