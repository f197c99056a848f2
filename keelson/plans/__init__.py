"""The jobs: the rental load and its checks, the club's questions, changes to the rental
tables, and the catalogue extraction, with runnable ``(spark, base)`` entry functions."""
