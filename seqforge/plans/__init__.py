"""Predefined queries over a directory of the input tables described in `sources.tables`.

Every query takes a session and that directory, and returns a DataFrame. Any data a query needs to
persist is written to a new subdirectory of the session's checkpoint directory; the functions in
`jobs` and `streaming` take explicit output paths instead.
"""
