"""DataFrame operators: relational building blocks, ordering, keyed loads,
text analytics, sparse matrices, friendship lists, graphs and models."""
