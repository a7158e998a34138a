"""DataFrame transformations on data keyed by place (``geo``) and year (``year``)."""
