"""Operators: pure functions from DataFrames to a DataFrame.

Nothing here touches storage; the plans in :mod:`talentflow.plans` decide
what is written where.
"""
