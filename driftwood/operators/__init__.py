"""DataFrame-to-DataFrame analytics for the corpus and the position log."""
