"""Suburb scoring on Spark: stage boundaries, sales, census and offences into one fact
row per suburb, scale four pillars to 0-100 scores and rank suburbs under weights."""

__version__ = "0.2.0"
