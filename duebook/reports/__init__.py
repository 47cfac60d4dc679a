"""Reports on a book of accounts. Each takes a SparkSession and the book directory, and uses clean rows."""
