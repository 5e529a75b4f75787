"""Market KPIs. Each runs as one job over all markets, and a room counts in every market it is in.

Shares are fractions, nothing is rounded, and amounts are never converted between currencies.
"""
