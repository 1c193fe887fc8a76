"""docflat: turn exported field-survey documents into flat, joinable tables with Spark.

Subpackages:

* ``sources``: reading the raw exports and fetching documents;
* ``functions``: read schemas and shared column expressions;
* ``operators``: DataFrame-to-DataFrame steps (versions, tables, checks, analytics);
* ``sinks``: writing tables and load receipts;
* ``plans``: ready-to-run jobs over an export folder, batch and incremental loads;
* ``streaming``: loads and reports over export files as they arrive.
"""
