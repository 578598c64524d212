"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame from any source and returns the running query. With
``every=None`` the query processes all available data and stops; with a trigger interval such as ``"1 minute"`` it runs
until stopped. When restarted on the same store, it resumes without data loss or double counting.

By default, deduplication jobs retain every key indefinitely, so late rows are never dropped. With a ``watermark`` such
as ``"3 days"``, they bound their state by evicting older keys, and older rows are dropped and counted; see
:mod:`gavel.streaming.horizon`. These jobs process their backlog before the call returns.
"""
