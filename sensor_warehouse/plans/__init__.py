"""Named jobs over a folder of input tables.

Each public function takes ``(spark, tables)`` -- a session and the folder
holding the input tables as ``{name}.parquet`` -- plus keyword parameters
with documented defaults, and returns a DataFrame.  Jobs that publish or
stage data write below the session's checkpoint folder and return what they
read back.  ``*_SQL`` constants beside a job state the same result in plain
SQL over the input tables; the tests compare the two.
"""
