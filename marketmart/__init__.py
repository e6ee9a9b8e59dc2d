"""Market-data warehouse jobs on Spark: feed staging, FX conversion, dimensions, facts and reports."""
