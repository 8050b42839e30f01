"""Plans: jobs that read tables, apply operators and write new table versions."""

from .apply import apply_scd, replay_batches, replay_in_order

__all__ = ["apply_scd", "replay_batches", "replay_in_order"]
