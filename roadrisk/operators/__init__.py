"""Functions from DataFrames to DataFrames. They publish nothing, though some run jobs to size or checkpoint data."""
