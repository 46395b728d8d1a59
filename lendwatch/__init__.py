"""Spark-native credit-risk analytics for loans whose outcomes arrive months after the decision.

The package is organised by layer:

* ``spec`` declares schemas, feature lists, category domains and policy constants once.
* ``sources`` reads the input tables with declared schemas and writes result tables.
* ``functions`` holds pure ``Column`` expressions (flags, ratios, bands, decisions, reasons).
* ``operators`` holds ``DataFrame -> DataFrame`` building blocks (drift, metrics, quality, model).
* ``plans`` composes operators into the jobs a data team schedules; each job takes
  ``(spark, data_dir, **params)`` and returns a DataFrame.
* ``streaming`` runs the scoring and outcome jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
