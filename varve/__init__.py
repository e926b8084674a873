"""Dimensional and fact modelling on Apache Spark.

The packages build on each other in this order:

``functions``  column expressions
``operators``  table-agnostic ``DataFrame -> DataFrame`` transformations
``sources``    raw inputs, stored tables and scratch space
``plans``      warehouse data models: players, actors, box scores and web traffic
``reports``    analytical reports on those data models
``models``     forecasting, scoring and clustering models trained on warehouse data
``jobs``       batch jobs that load and update the stored tables
``streaming``  streaming jobs that update the same tables
``queries``    entry points for all of the above, as functions of ``(spark, source_dir)``
"""

__version__ = "0.1.0"
