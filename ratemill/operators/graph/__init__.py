"""Graph operators on quotes: currencies are the nodes, and the rates of one day or month are the edges (links)."""
