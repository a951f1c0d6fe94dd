"""DataFrame operators: each takes and returns DataFrames and starts no job of its own,
except where a checked broadcast needs an exact row count."""
