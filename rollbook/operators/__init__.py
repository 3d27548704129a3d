"""Domain-independent DataFrame operators: joins, numbering, graphs, similarity and rewrites."""
