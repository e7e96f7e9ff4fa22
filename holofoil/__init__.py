"""holofoil: collectible-card market analytics on Apache Spark.

The library loads landed catalog and price feeds into a de-duplicated,
date-partitioned price history, finds the products whose prices moved,
classifies products by type and era, searches the catalog, maintains
watchlists, inventories and snapshot logs, and values an inventory to say
what to reprice.  Every job is a chain of DataFrame transformations;
I/O happens only at the edges (``holofoil.sources``).
"""

__version__ = "0.1.0"
