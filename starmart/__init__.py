"""starmart: a PySpark library for building and checking dimensional warehouses.

The package is organised by kind of work:

* ``functions``  - column expressions: cleaning rules, calendar attributes, exact ratios.
* ``sources``    - reading raw extracts, checking sources, writing and publishing tables.
* ``operators``  - reusable DataFrame operators: surrogate keys, lookups, slowly changing
                   dimensions, data-quality checks, graph walks, ranking.
* ``plans``      - the wholesale sales mart composed from those operators: staging,
                   dimensions, facts, reports, checks and the warehouse loads.
* ``streaming``  - Structured Streaming and micro-batch upserts of arriving sales lines.
"""

__version__ = "0.1.0"
