"""Where data comes from and goes to: landed tables, topics, CSV files and catalog tables."""
