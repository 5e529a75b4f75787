"""Geospatial analytics: grid cells, hotspots, market bounding boxes and nearest competitors."""
