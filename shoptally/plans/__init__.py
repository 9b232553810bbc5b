"""Multi-step jobs intended to be run by a scheduler. Each is safe to rerun after any failure."""
