"""pitchlake: football fixture lakehouse jobs on Apache Spark.

Raw API responses are landed as versioned bronze snapshots, decoded into a
typed and deduplicated silver fixtures table, and turned into leakage-free
pre-match features (rolling form, streaks, outcome labels) plus data-quality
reports.  Every job handles any number of (league, season) scopes at once and
is written with DataFrame operations so that Catalyst plans it.
"""

__all__ = ["session", "schemas"]
