"""Reports on the warehouse models. Inputs are DataFrames, either stored or computed on demand."""
