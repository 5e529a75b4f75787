"""Infer bookings from availability calendars.

Bookings are not published, but calendars are. A night that changes from available to unavailable
has most likely been booked. This package turns repeated calendar scrapes into daily observations,
availability transitions (flips), and a status for every night.
"""
