"""Census profiling and decision-tree classification on Spark.

Subpackages:

* ``sources``: reading the stored tables and census text files.
* ``functions``: column expressions (trimming, splitting, hashing, entropy).
* ``operators``: DataFrame-to-DataFrame building blocks.
* ``plans``: end-to-end jobs taking a session and a data folder.
* ``streaming``: Structured Streaming versions of the ingest and scoring jobs.
"""
