"""blotter: Spark-native analytics for city incident records.

The package profiles and cleans raw incident exports, summarises them by
category, place and time, bands categories by quantile, estimates densities,
merges revision feeds (batch and streaming) and trains and evaluates
random-forest classifiers.  Every capability is a function from DataFrame(s)
to a DataFrame, so Catalyst plans the whole chain and nothing passes through
the driver.
"""

__version__ = "0.1.0"
