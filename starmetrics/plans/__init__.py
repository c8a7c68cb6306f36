"""The semantic model over a star and the named jobs built on it."""
