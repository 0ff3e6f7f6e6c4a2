"""DataFrame-to-DataFrame steps of a classification study."""
