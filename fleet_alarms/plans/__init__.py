"""Batch jobs, grouped by purpose.

A job is a function that takes a Spark session and the input data directory. If its result can be expressed
in plain SQL, a `.sql` file of the same name is stored alongside it, and the tests compare the two.
"""
