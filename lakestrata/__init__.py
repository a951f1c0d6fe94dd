"""lakestrata: a Spark-native bronze/silver/gold engine for paged JSON directory feeds.

Raw feed pages are decoded, validated and landed as bronze records; bronze is curated into
a deduplicated, location-partitioned silver table; silver is summarised into gold counts.
Every step is a DataFrame transformation or a Spark job, so the same code runs on a laptop
and on a large cluster.
"""

__all__ = ["schema", "session"]
