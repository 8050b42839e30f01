"""Operators: pure DataFrame-to-DataFrame steps of keeping a dimension up to date."""

from .checks import conform, key_violations, schema_report, validity_problems, validity_violations
from .history import as_of_snapshot, integrity_violations, point_in_time, reconcile
from .matching import key_match, matched_update, merge, merge_join, not_matched_insert, target_only_keep
from .metrics import heavy_keys, merge_decisions, merge_metrics
from .net import latest_across_batches, latest_in_batch, latest_per_key
from .scd import scd1, scd2, scd3
from .stamps import Audit, Validity, add_audit_columns, add_prev_columns, initial_load, stamp_effective_date

__all__ = [
    "Audit",
    "Validity",
    "add_audit_columns",
    "add_prev_columns",
    "as_of_snapshot",
    "conform",
    "heavy_keys",
    "initial_load",
    "integrity_violations",
    "key_match",
    "key_violations",
    "latest_across_batches",
    "latest_in_batch",
    "latest_per_key",
    "matched_update",
    "merge",
    "merge_decisions",
    "merge_join",
    "merge_metrics",
    "not_matched_insert",
    "point_in_time",
    "reconcile",
    "scd1",
    "scd2",
    "scd3",
    "schema_report",
    "stamp_effective_date",
    "target_only_keep",
    "validity_problems",
    "validity_violations",
]
