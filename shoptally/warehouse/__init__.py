"""The order warehouse: staging, intermediate models, marts, metrics and incremental refreshes."""
