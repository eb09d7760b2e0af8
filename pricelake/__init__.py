"""pricelake: a Spark-native medallion pipeline for market price quotes.

Raw JSON price payloads from many providers land in a bronze table, are
flattened into typed quotes (silver) and summarised into daily per-coin
metrics (gold).  Every stage is a DataFrame transformation; the table layer
adds keyed upserts on partitioned Parquet so that days can be re-run,
ranges recomputed and new landings processed incrementally.
"""

__version__ = "0.1.0"
