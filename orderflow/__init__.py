"""orderflow: a Spark-native retail order pipeline.

Raw JSON order messages from a topic (or a folder holding the topic's
envelope) are landed in a bronze table, cleaned under declarative quality
rules into silver, rolled up into hourly gold sales tables, and exposed to
readers through a governed view with a store row filter and contact masks.
Every step is a DataFrame transform that runs the same in batch and under
Structured Streaming, using built-in Spark expressions only.
"""

__version__ = "0.1.0"
