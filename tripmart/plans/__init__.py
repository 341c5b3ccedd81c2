"""Jobs over a folder of trip tables.

Every function here takes a ``SparkSession`` and the folder holding the tables (see
``tripmart.sources.tables``) plus keyword parameters, and returns a DataFrame. Jobs that write
tables put them in a fresh run folder below the session's shared checkpoint folder unless a
``root`` is given, and return what they wrote read back from storage.
"""
