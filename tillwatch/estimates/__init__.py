"""Approximate queries using fixed-size sketches with known error bounds, and sampling for manual review."""
