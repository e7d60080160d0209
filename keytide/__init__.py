"""keytide: keyed, stateful and recoverable record analytics on Spark.

The library works on streams of ``(key, value, event time)`` records. It keeps
per-key running totals, resets them on calendar boundaries, fires event-time and
processing-time timers, guards jobs against bad records with quarantine and
failure budgets, resumes jobs from checkpoints, carries keyed state into changed
job versions, and reads checkpoint listings and keyed state back as tables.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
DataFrame and Structured Streaming APIs. Batch forms use window functions and
aggregations; stream forms use ``transformWithStateInPandas`` processors.

Subpackages:

* ``sources``   -- table and stream readers, the counter source, declared schemas
* ``functions`` -- column expressions: text rendering, time zones, manifests
* ``operators`` -- batch operators: keyed sums, timers, resets, guards, budgets
* ``streaming`` -- stateful processors and restartable streaming jobs
* ``plans``     -- ready-made jobs over the record, attempt and checkpoint tables
"""

__version__ = "0.1.0"
