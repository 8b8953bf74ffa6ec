"""costlens: incremental loads, marts and warehouse-cost reports as Spark jobs.

The library is organised in layers:

* ``costlens.functions`` - Column-level helpers (exact rounding, model-name
  extraction, query-tag parsing, surrogate keys, time windows).
* ``costlens.sources`` - declared schemas, table readers and the table writer
  used by incremental loads (staged, partition-scoped overwrites).
* ``costlens.operators`` - pure DataFrame -> DataFrame transforms: merges,
  deduplication, windows, joins, marts, dev subsets, data checks, lineage and
  the workload, tag, lateness and freshness reports.
* ``costlens.plans`` - runnable jobs of the form ``job(spark, base_dir, ...)``
  that read the raw tables under ``base_dir`` and apply the operators.
* ``costlens.streaming`` - Structured Streaming versions of the upsert and the
  append-with-dedup load patterns.
"""

__version__ = "0.1.0"
