"""Data quality: reusable checks, per-table tests, and freshness and reconciliation monitors."""
