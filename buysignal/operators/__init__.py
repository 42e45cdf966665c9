"""DataFrame-to-DataFrame transformations that write nothing except temporary tables."""
