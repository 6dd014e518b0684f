"""DataFrame-to-DataFrame building blocks; none reads the clock or collects rows."""
