"""Candidate selection for a book recommender, written as Spark jobs.

The package turns a shelf-interaction log into training ratings with dense
reader ids, trains and evaluates ALS matrix-factorisation models, and selects
the best-scoring books for each request: from a stored reader vector when the
model knows the reader, otherwise by folding the request's history into the
item space.  Every step is a DataFrame transformation, so the same code runs
over batch tables and inside Structured Streaming micro-batches.

Layout:

* ``sources``   -- declared schemas, table readers, user-map and model storage
* ``functions`` -- column expressions (JSON fields, id parsing, hashing, vectors)
* ``operators`` -- DataFrame-to-DataFrame building blocks
* ``plans``     -- named jobs that read a folder of tables and return a result
* ``streaming`` -- file-stream ingestion and request serving
"""

__version__ = "0.1.0"
