"""dimflow: keep dimension tables up to date on stock Spark.

Merge a batch of changed rows into a dimension as slowly changing dimension
Type 1 (overwrite), Type 2 (dated versions) or Type 3 (previous value beside
the current one), with composite keys, null-safe change detection, custom
update conditions, audit and actor columns, input checks and merge metrics.
Every merge is a plain DataFrame transformation; tables are Parquet snapshots.
"""

from .operators import Audit, Validity, scd1, scd2, scd3
from .plans import apply_scd, replay_batches

__all__ = ["Audit", "Validity", "apply_scd", "replay_batches", "scd1", "scd2", "scd3"]
