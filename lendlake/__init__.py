"""Spark jobs that land lender CSV files, conform them to typed loan tables, load them
incrementally and test them. See the README for the layout and the jobs."""
