"""Column expressions shared by the jobs: number and label cleaning, dates, keys, statistics."""
