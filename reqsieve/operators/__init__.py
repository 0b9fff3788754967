"""DataFrame transformations. None of them reads input tables directly."""
