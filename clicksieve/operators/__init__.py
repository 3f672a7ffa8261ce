"""Batch transformations over events and messages."""
