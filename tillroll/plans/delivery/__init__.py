"""Pizza delivery queries and jobs over the order, dispatch and rating feeds and lookup tables."""
