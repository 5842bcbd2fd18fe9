"""Each job takes input DataFrames, publishes its tables and exports to a warehouse, and returns its main result."""
