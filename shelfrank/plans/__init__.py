"""Named jobs.  Each takes a session and the folder holding the input tables
(``shelf_events``, ``shelf_lines``, ``reader_ids``, ``user_vectors``,
``item_vectors``, ``request_records`` as Parquet) and returns a DataFrame."""
