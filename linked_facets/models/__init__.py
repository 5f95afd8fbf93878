"""Models trained with Spark. Each takes DataFrames and returns a DataFrame of predictions."""
