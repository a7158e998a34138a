"""Batch jobs composed of sources, operators and models.

Every job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that persist results
also take ``out_dir``, the root of a ``Store``; if it is omitted, they write to a new subdirectory of the shared one.

Each module has a companion ``<module>_sql`` that defines the expected job output in plain DuckDB SQL. The tests
compare the jobs against these reference queries; the jobs themselves never use them.
"""
