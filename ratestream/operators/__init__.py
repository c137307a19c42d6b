"""DataFrame-to-DataFrame operators of the rate jobs."""
