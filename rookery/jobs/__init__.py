"""Runnable jobs: each takes a SparkSession and the folder of landed tables.

A job reads the tables it needs, builds its plan from the operators and plans
of this package, writes where its purpose is to write (into a fresh warehouse
below the shared folder), and returns its result as a DataFrame.
"""
