"""The batch jobs that write the warehouse: seed, discover, enrich, metrics and the feed loads.

Each job is idempotent and publishes its tables atomically.
"""
