"""Serving layer: documents and pages structured for a website to read."""
