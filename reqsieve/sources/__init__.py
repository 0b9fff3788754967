"""Data sources: input tables, third-party file parsers and synthetic data generators."""
