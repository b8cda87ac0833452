"""shiftbook: a Spark-native time-and-attendance engine.

It ingests fixed-width staff rosters and badge punch exports, derives one
attendance row per roster row (presence, absence reason, shift and reporting
area) with ordered rules and lookups, repairs closed days from late punches,
and keeps daily, monthly, yearly and snapshot tiers of that history.

Every operator is a function from DataFrames to a DataFrame; the jobs in
``shiftbook.plans`` and ``shiftbook.streaming`` compose them and persist the
results.
"""

__all__ = ["codes", "schemas"]
