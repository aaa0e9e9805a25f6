"""lakestrata: layered data-lake pipelines for a loyalty-redemption feed, on Spark.

The package loads landing feeds into raw tables, promotes them to trusted and
gold tables through SQL or DataFrame steps, applies change sets with
conditional merges, keeps type-2 history, and runs the analytics, quality and
streaming jobs of the redemption domain.  Everything is expressed with the
DataFrame / SQL API so Catalyst plans it and the work runs on the executors.
"""

__version__ = "0.1.0"
