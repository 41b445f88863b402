"""Models trained on data from the cleansed zone."""
