"""ML counterparts of the warehouse's rule-based models: churn, lifetime value, segments, forecasts and alerts.

Every model trains only on data before its cutoff, so its results can be backtested against later data.
"""
