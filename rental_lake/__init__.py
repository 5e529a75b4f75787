"""Short-term-rental market analytics on Apache Spark.

Transforms raw search, listing, calendar, price and review responses into listing tables, inferred
occupancy and market KPIs. See the README for an overview of the packages.
"""

__version__ = "0.2.0"
