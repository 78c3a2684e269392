"""lakeshop: a PySpark library for an omnichannel retail lakehouse.

Web, point-of-sale, marketplace and clickstream records move through a raw
(bronze), a conformed (silver) and a reporting (gold) layer.  Every transform
is a function from DataFrames to a lazy DataFrame built from Spark's own
expressions, so Catalyst plans, prunes and pushes down the whole pipeline.
"""

__version__ = "0.1.0"
