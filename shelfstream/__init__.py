"""shelfstream: retail analytics on Spark for baskets, stock movements and a product catalog.

The library reads topic dumps (Kafka-style envelopes of JSON records) and
demand logs, validates them strictly, and computes stock per shop, all-time
and windowed profit, time-range reports and restock decisions.  Every job is
a DataFrame transformation, shared between batch replays and Structured
Streaming queries.
"""

__version__ = "0.1.0"
