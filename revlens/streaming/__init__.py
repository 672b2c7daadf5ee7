"""Incremental jobs over the clickstream read as a stream."""
