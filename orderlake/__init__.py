"""orderlake: order and delivery analytics on Spark.

Lands order-line feeds with batch lineage, types and de-duplicates them, gates
batches on declarative data-quality rules, loads a star schema with slowly
changing dimensions, builds monthly supplier, route, customer, inventory and
late-delivery marts with ranked reporting views, and trains a late-delivery
risk model. Every step is a DataFrame function; nothing is collected to the
driver except small configuration (the rule pack) and one-row verdicts.
"""

__version__ = "0.1.0"
