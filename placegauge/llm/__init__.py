"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Documents are rows with ``doc_id`` and ``text`` columns. No operator requires unique or non-null ids.
``queries`` applies each operator to the tables in a data directory.
"""
