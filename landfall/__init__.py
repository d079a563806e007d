"""landfall: load folders of headerless delimited extracts into dated, typed Parquet snapshots.

The library is a set of Spark column functions and DataFrame transforms:

* ``landfall.functions``  column-level cleaning and parsing (trim, blank-to-null, lenient numbers and dates)
* ``landfall.sources``    the landing store (files, raw lines, schema sidecars), the sidecar catalog,
                          the delimited-text scan, and reading snapshots back
* ``landfall.operators``  row filters, normalization, typed projection, loss and quality audits
* ``landfall.sinks``      snapshot and run-report writers, and the few file-system calls they need
* ``landfall.plans``      per-table and batch ingestion jobs, request replay, and the named jobs
* ``landfall.streaming``  continuous ingestion of files as they land
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
