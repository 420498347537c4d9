"""Reusable DataFrame transformations.

Rating DataFrames have the columns ``user_id``, ``item_id``, ``rating`` and ``ts``. Unless an
operator documents otherwise, rows must be valid: no missing values and a rating on the scale.
"""
