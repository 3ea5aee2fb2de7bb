"""Employee attrition analytics on Spark: from raw HR feeds to published risk scores."""

__version__ = "0.1.0"
