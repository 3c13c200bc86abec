"""Entity resolution: identify customer ids that refer to the same person."""
