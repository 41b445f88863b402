"""Analytics on the raw and cleansed zones, implemented as DataFrame transformations."""
