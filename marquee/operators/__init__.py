"""DataFrame operators: each takes and returns DataFrames and stays lazy,
except where a docstring names the action it runs."""
