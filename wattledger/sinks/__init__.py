"""Writers for published files and incrementally updated tables."""
