"""Views and lookups for a front end. Unknown keys return an empty result instead of raising."""
