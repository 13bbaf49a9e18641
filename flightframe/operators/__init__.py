"""DataFrame operators: each takes a :class:`~flightframe.sources.tables.Tables`
bundle (and parameters) and returns a lazy DataFrame."""
