"""chirpflow: batch and streaming analytics on tweet captures, built on Spark DataFrames.

The library turns raw JSON tweet lines (or a nested tweet archive) into typed tweet
tables, counts and ranks retweets, renders text reports, and keeps running counts over
an arriving capture. Every operator is a DataFrame transformation made of Spark's own
expressions, so the same code runs in local mode and on a cluster.
"""

__version__ = "0.1.0"
