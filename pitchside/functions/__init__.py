"""Column expressions shared by the jobs: paths, dates, names, values, EMAs."""
