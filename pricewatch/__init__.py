"""Commodity price audit on Spark.

The package turns a list of alerted price series, a series catalog and
collected publisher documents (saved web pages, archived mail, downloaded
report files, stored model answers) into a ranked discrepancy report of
stored versus latest published prices.  Every step is a DataFrame
transformation; per-document parsing (HTML, MIME, workbooks) runs inside
Arrow-batched ``mapInPandas`` tasks over partitions of documents.
"""

__version__ = "0.1.0"
