"""Column expressions shared by the jobs: strict number parsing, JSON field kinds and
UTC time arithmetic on epoch microseconds.
"""
