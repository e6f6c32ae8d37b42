"""Column-level helpers: projection, distances, clock times, rounding."""
