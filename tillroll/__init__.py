"""tillroll: retail warehouse jobs on Spark.

Stock and profit data marts built from stock-takes and deliveries, lookups
against the stock mart, visit mutations from JSON payloads and CSV
increments, an append-only generator config log, and the visit generator's
sampling jobs -- all as DataFrame plans that Spark partitions and shuffles.
"""

__all__ = ["session", "storage", "schemas"]
