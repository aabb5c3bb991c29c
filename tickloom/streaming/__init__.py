"""Structured Streaming versions of the bar, indicator, zone and forecast jobs.

Late data must never be dropped, so no stream has a watermark. Window and session aggregates are kept in Spark's state
store. Results that depend on bar order come from incremental *views*, whose ``absorb`` method reruns the batch
operators over the range a micro-batch may have affected, so a large backfill is as parallel as a batch job.
"""
