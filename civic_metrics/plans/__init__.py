"""Pipelines, with one package per dashboard subject area.

In each package, `jobs` reads input and publishes results, `queries` exposes each result as a function of a
SparkSession and an input directory, and the other modules contain DataFrame transformations. Each `.sql` file
is an independent reference implementation of the query with the same name, used by the tests.
"""
