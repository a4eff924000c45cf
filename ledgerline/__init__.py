"""ledgerline: retail-banking loads, validation, pricing and portfolio reports on Spark.

Subpackages:

* ``functions``: column expressions (banding, pricing, CSV field typing);
* ``operators``: DataFrame-to-DataFrame steps (silver views, pricing books
  and audits, reports, current-state merges, quality checks, sketches);
* ``sources``: landing folders, synthetic tables;
* ``streaming``: commit logs and rate-limited incremental loads;
* ``plans``: named datasets, the scheduled refresh and runnable jobs.
"""
