"""pricelake: a Spark-native analytics engine for daily equity prices.

Given an index's member list and a lake of daily bars, it keeps the lake
current, builds the daily price fact (returns, moving means, return since a
base date), rolls it up by ticker, sector and sub-industry, publishes a star
schema and answers the dashboard questions asked of it.
"""

__version__ = "0.1.0"
