"""DataFrame-to-DataFrame operators of the shop analytics jobs."""
