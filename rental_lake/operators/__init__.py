"""General-purpose DataFrame operators that Spark lacks, designed to tolerate key skew."""
