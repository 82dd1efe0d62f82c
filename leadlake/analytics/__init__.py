"""Business reports. Each takes a SparkSession and a lake or archive directory, and uses current rows in local time."""
