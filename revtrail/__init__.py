"""revtrail: load periodic snapshots of scraped school reviews and report what changed.

The package is organised the way the data flows:

* ``sources``   - the drop folder (listing, JSON snapshot documents, previews) and the
                  stored tables (ledger, schools, review history, stage, result tables).
* ``functions`` - column helpers and the small per-record parsers that run inside
                  Arrow-batched tasks (snapshot JSON cells, review HTML).
* ``operators`` - DataFrame -> DataFrame building blocks: eligibility, per-snapshot
                  counts, count-gated differences, ledger flags, school dimension,
                  review key checks, monitoring, sketches and a partial-scrape model.
* ``plans``     - end-to-end jobs: load snapshot files, the daily ingest, the
                  differences report, and one function per packaged query.
* ``streaming`` - the same ingest driven by Structured Streaming over a drop folder.
"""

__version__ = "0.1.0"
