"""starloom: load, conform, audit and summarise a star schema on Apache Spark.

A fact table and its lookup dimensions are described by frozen rule objects
(:mod:`starloom.model`); every step is a ``DataFrame -> DataFrame`` function
so that Catalyst sees the whole plan.  The visitor-arrivals model is one
preset (:mod:`starloom.plans.arrivals`).
"""

__version__ = "0.1.0"
