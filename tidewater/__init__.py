"""tidewater: Spark-native ingestion and change-data-capture for product and customer feeds.

The library turns raw landed JSON and CSV feeds into clean, current analytics tables:
it unnests product documents, splits them into per-category tables declared by a
metadata document, flags incomplete records, keeps tables current with
latest-record-wins upserts, ingests landed files incrementally and converts
between CSV, JSON and Parquet.  Every operator is a DataFrame -> DataFrame
function built from Spark's own relational operators, so Catalyst plans the
work and it scales with the cluster.
"""

__version__ = "0.1.0"
