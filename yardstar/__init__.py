"""yardstar: a Spark warehouse for car-rental companies that share yards.

Layers:

* ``sources``   – read the companies' daily feeds with their declared schemas,
  conform partner feeds (defaults, text coercion).
* ``operators`` – reusable DataFrame operators: snapshots of versioned feeds,
  surrogate keys, SCD1 upserts, insert-if-absent, role lookups.
* ``functions`` – column expressions (exact day arithmetic, percentages,
  calendar parts, address parsing).
* ``plans``     – the jobs: staging, data-quality checks, dimensions, facts,
  management reports, fleet analytics, finance, sketches and models.
* ``streaming`` – Structured Streaming versions of the live rental counters.
* ``store``     – versioned table publishing: a table becomes visible only
  after it is completely written.
"""

__all__ = ["config", "schemas", "store"]
