"""Jobs: each takes a SparkSession and the folder holding the project tables, and returns a
DataFrame. Jobs that write (to the lake or to side tables) write under a fresh folder in the
session's checkpoint directory and return what they read back."""
