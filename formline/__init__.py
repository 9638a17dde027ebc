"""Horse-racing analytics on Spark: from archived pages to ranked race-day predictions."""

__version__ = "0.1.0"
