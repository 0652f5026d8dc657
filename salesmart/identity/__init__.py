"""Entity resolution: link related customer ids and repair corrupted names."""
