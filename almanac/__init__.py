"""almanac: Spark jobs that mirror a directory of published time-series files,
snapshot a population API, and report over both.

Layout:
  functions/  column expressions (cleaning, typing, keys, time, JSON)
  sources/    readers: stored tables, snapshot documents, index pages, data files, HTTP
  operators/  DataFrame -> DataFrame jobs: series reports, mirror diff, snapshots,
              queue messages, object versions
  sinks/      writers for mirrored objects, manifests, and report tables
  plans/      runnable jobs taking (spark, tables_dir) that wire sources to operators
  streaming/  Structured Streaming versions of the jobs that follow arriving data
"""

__version__ = "0.1.0"
