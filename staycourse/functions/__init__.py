"""Column expressions shared by all operators and jobs.

Each step in building an expression is a JVM call, so static expressions are cached.
"""
