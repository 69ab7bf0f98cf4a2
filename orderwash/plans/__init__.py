"""Composite jobs: cleaning, quality accounting, reports, landing and tuning."""
