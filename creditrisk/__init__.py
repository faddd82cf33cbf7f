"""creditrisk: credit-risk analytics on Spark.

Profiles loan portfolios, fits cleaning and encoding state, trains and compares default
models with ``pyspark.ml``, and scores and explains whole tables of loan applications.
"""

__version__ = "0.1.0"
