"""Structured Streaming jobs over fetch rows as they land.

Rows may land in any order and split, rows of earlier runs may land after
later ones, and none may be dropped for lateness, so no watermark is used.
Instead every result is defined by order-insensitive state: replayed copies
are removed with streaming deduplication on ``(run_id, batch_pos)``, and
per-key first/last values are ``min``/``max`` aggregates of ordered structs,
which give the same answer whatever the arrival order.
"""
