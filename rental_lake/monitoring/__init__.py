"""Warehouse monitoring: sync runs, feed coverage and key integrity."""
