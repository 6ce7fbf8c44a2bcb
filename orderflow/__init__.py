"""Order-event lakehouse jobs on Apache Spark.

Landing CSV batches are ingested into an append-only bronze table, reduced to
one row per event and one current state per order (silver), and published as
a BI fact with dimensions and a per-minute revenue rollup (gold).
"""

__version__ = "0.1.0"
