"""loanlens: consumer-loan cleaning, exclusion, publishing and rule-based scoring on Spark.

Subpackages: ``functions`` (column builders), ``operators`` (DataFrame steps),
``sources`` (readers, parsers, writers, catalog), ``streaming`` (file ingest
stream) and ``plans`` (derived tables, whole jobs, ready-to-run queries).
"""

__version__ = "0.1.0"
