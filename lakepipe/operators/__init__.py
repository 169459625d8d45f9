"""DataFrame-to-DataFrame operators of the lake's jobs."""
