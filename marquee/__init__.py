"""marquee: a Spark-native film warehouse.

It turns a delivered film catalogue feed, with multi-valued genre and cast fields, into a
star schema of keyed dimensions, a performance fact and bridge tables; checks its quality;
refreshes it in full or incrementally (batch and streaming); and serves aggregate views,
rankings and exports as DataFrame jobs that scale across a cluster.
"""

__version__ = "0.1.0"
