"""An e-commerce data lake on Spark: landing files, topics, raw zone, cleansed zone and reports."""

__version__ = "0.1.0"
