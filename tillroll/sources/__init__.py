"""Reading the store tables and writing results."""
