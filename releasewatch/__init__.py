"""releasewatch: Spark jobs for PC game releases collected from three storefronts.

The library turns saved store documents into a date-partitioned raw lake, folds
that lake into a normalised catalog, and computes the dashboard figures, the
weekly report and the per-subscriber notifications from the catalog.  Every job
is a DataFrame plan; no table is collected out of the cluster.

Layout:

* ``sources``   - declared schemas, table readers, the raw lake and the catalog store
* ``functions`` - column expressions (dates, ids, money, HTML helpers, id numbering)
* ``operators`` - DataFrame -> DataFrame building blocks
* ``plans``     - jobs taking ``(spark, root)`` that read tables and run operators
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

from datetime import datetime, timezone

AS_OF = datetime(2025, 8, 8, 11, 0, 0, tzinfo=timezone.utc)
"""Default clock for every job: jobs never read the wall clock."""

STORES = {1: "steam", 2: "epic", 3: "gog"}
"""Store ids and names, fixed by the catalog schema."""
