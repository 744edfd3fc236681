"""The analyses, as functions from store DataFrames to a result DataFrame."""
