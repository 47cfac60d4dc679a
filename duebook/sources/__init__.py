"""Table readers and writers. Any path accessible to Spark is supported."""
