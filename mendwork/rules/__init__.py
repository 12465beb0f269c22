"""Business rules that derive stages, flags and deadlines from statuses, codes and dates.

Dashboards match on the exact label values, so irregular spellings are preserved.
"""
