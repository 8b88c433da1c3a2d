"""carestar: a PySpark engine for clinical dimensional warehousing and encounter analytics.

The library turns a hospital's normalized source extracts (patients, providers,
encounters, diagnoses, procedures, billing and two change feeds) into a star
schema with type 1 and type 2 dimensions, and answers volume, readmission,
diagnosis-procedure and revenue questions from either schema.

Every job is a DataFrame plan: Catalyst and adaptive execution pick the
physical strategy, and Python only builds plans.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
