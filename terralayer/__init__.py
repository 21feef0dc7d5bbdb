"""terralayer: vector-geospatial analytics and validated record loading on Spark.

Layers are DataFrames with a geometry struct column (see ``terralayer.functions.geometry``).
Every public job takes a SparkSession and the folder holding the input tables, and returns a
DataFrame; jobs that persist results write them under the session's table root
(``terralayer.session.table_root``).
"""

__version__ = "0.1.0"
