"""firmograph: versioned business-registry data to publishable company tables, on Spark.

The library builds current company profiles from type-2 history tables, normalises
multilingual text, tags every company with ranked business segments from a rule
dictionary, and refreshes a double-buffered published snapshot together with a keyed
company cache. Everything is expressed as DataFrame operations so that Catalyst plans
the joins, aggregations and shuffles.
"""

__version__ = "0.1.0"
