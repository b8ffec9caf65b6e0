"""Jobs: each composes operators over the tables of a data folder.

A job takes ``(spark, root)`` where ``root`` is the folder holding the input
tables, plus its own parameters, and returns a DataFrame.  Jobs that write
(lake, warehouse, archives) take their output folders as parameters; when none
is given they use a fresh folder below the session's checkpoint folder.
"""
