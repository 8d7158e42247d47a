"""rostermill: contact-list import, exact and near-duplicate detection, lead scoring and
listing, written as Spark DataFrame, SQL and Structured Streaming jobs."""

__version__ = "0.1.0"
