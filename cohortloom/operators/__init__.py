"""DataFrame transformations that build a study from source records."""
