"""Reading and writing the jobs' tables."""
