"""Statistical and machine learning models.

A model that takes a ``cutoff`` trains only on earlier data and scores the rest, so its output
also serves as a holdout evaluation. Multi-pass models first materialize their examples in the
shared workspace, so calling one triggers Spark jobs eagerly.
"""
