"""Table loading, raw text drops, the rating feed and catalog and history updates."""
