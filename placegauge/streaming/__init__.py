"""Structured Streaming jobs that read an input table as a file stream.

Each call processes the files that arrived since the last call with the same ``out_dir``, then returns its sink
table. Data may arrive years late and must still be included, so no watermarks are used.
"""
