"""Reports for planners and reliability engineers. Each takes a SparkSession and data directory."""
