"""fleetlake: Spark-native generation, landing and quality checking of fleet event data.

The package is organised by what each module does:

* ``functions``  column expressions (JSON field access, time parsing, keyed random draws)
* ``sources``    readers and writers of the landing zone and the tables
* ``operators``  DataFrame -> DataFrame transformations (validation, injection, batches, ...)
* ``plans``      named jobs that read the tables of a folder and compose operators
* ``streaming``  Structured Streaming forms of generation and ingestion
"""

__version__ = "0.1.0"
