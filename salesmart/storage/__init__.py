"""Output storage: catalog tables, atomic releases and incrementally updated tables."""
