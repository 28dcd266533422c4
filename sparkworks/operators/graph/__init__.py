"""Property-graph analytics on a pair of DataFrames: vertices with ``id``
and edges with ``src`` and ``dst``.  Everything is built from joins and
aggregations; iterative algorithms run a short driver loop over
distributed rounds and cut lineage by checkpointing each round."""
