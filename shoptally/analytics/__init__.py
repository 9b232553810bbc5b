"""Reports on products, customers, revenue and visitor journeys."""
