"""End-to-end jobs over a folder of input tables (``<folder>/<table>.parquet``).

Each job takes a Spark session and the folder, reads the tables it needs,
runs its operators and returns the result as a DataFrame. Jobs that own a
stored output (an appended table, an upserted table, a reject list) write
it with :func:`marketframe.sources.store.stored` and return what was stored.
"""
