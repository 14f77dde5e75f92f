"""Analytical transformations. Each takes DataFrames and returns one, without any file I/O.

They are lazy, except for a few that first inspect a catalogue or value range to choose a plan.

In the delivery modules, ``lines`` and ``deliveries`` are the cleansed order and dispatch feeds of
:mod:`tillroll.operators.cleansing`. Feeds are multisets: duplicate rows count as separate facts.

Results with a small, fixed number of rows are sorted. Results that grow with the data are not,
because a global sort would be their most expensive step.
"""
