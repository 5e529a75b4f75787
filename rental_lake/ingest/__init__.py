"""Parse raw responses and external feeds into typed rows.

Invalid input is quarantined or skipped and never fails the job.
"""
