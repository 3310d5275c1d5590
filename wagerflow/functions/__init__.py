"""Column-level helpers: UTC time, strict JSON, vectors, text and models."""
