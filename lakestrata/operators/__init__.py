"""DataFrame -> DataFrame operators: dedup, merge, history, hierarchy, graph, sketches."""
