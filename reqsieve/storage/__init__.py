"""Storage for job outputs, with atomic replacement so that readers never see partial writes."""
