"""Storage for result tables on any file system that Spark can write to."""
