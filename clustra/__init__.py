"""clustra: grouping and topic modelling on Spark DataFrames.

Groups points (k-means, bisecting k-means, Gaussian mixtures), documents (LDA topic
models over count vectors built from raw text) and graph vertices (power iteration
grouping of similarity graphs). Inputs and outputs are DataFrames; fits use
``pyspark.ml``; everything else is Spark SQL expressions, joins and aggregations.
"""

__version__ = "0.1.0"
