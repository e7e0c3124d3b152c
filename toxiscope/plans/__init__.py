"""End-to-end jobs.  Each job takes ``(spark, root)``, reads the source tables
under ``root`` and returns a DataFrame; jobs that write take their output
locations from the session's shared folder or from explicit arguments."""
