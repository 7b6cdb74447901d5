"""Models trained on the catalog and the search log with Spark MLlib."""
