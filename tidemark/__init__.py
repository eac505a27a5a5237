"""tidemark: product analytics and experiment analysis as Spark jobs.

Every operator takes DataFrames (plus column names and parameters) and returns
DataFrames; the heavy lifting stays in Spark SQL expressions, shuffles,
windows, MLlib and Structured Streaming.  Only model-sized results (a handful
of coefficients, a covariance matrix, a few scalars) are ever brought to the
Spark driver.
"""

__version__ = "0.1.0"
