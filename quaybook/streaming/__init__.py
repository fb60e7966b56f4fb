"""Streaming jobs that update results incrementally as rows and files arrive.

Late data is never dropped, so there are no watermarks. State is a table of additive aggregates,
which makes every result independent of arrival order and micro-batch boundaries.
"""
