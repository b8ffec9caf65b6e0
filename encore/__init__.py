"""encore: Spark jobs for the event logs of a music-streaming service.

The package decodes song plays, page requests, logins and account changes from
broker records or archived files, adds event-time calendar and name columns,
keeps them in an hourly partitioned Parquet lake, loads a warehouse fact table
that is safe to reload, and computes listening, session and audience measures.

Every transform is a plain ``DataFrame -> DataFrame`` function so that batch
and Structured Streaming share one code path.  Importing the package has no
side effects.
"""

__all__ = ["schemas", "session"]
