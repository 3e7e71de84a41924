"""End-to-end jobs run by the CLI, which take input paths or DataFrames and write their results."""
