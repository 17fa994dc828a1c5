"""DataFrame -> DataFrame operators the queries are composed from.

Each operator returns a lazy DataFrame, takes column names as arguments, never
collects rows and never changes session settings.
"""
