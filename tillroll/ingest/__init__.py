"""Ingestion of untyped input: the sites' JSON feed and CSV sheets of demand observations."""
