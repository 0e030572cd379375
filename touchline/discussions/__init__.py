"""Forum threads, their comments, and per-match discussion records."""
