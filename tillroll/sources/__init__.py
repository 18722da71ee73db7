"""Data sources and sinks: input tables, the results store and time-partitioned tables."""
