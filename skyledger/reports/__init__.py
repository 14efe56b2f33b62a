"""Read-only analytics: dashboards, time series, and data quality reports on feeds, loads and locations."""
