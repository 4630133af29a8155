"""quarry: shop and feed analytics as composable PySpark DataFrame jobs.

Subpackages: ``functions`` (column expressions), ``operators`` (dense keys,
checks, load contracts, merges), ``plans`` (the models), ``sources``
(reading, publishing, loaders), ``jobs`` (jobs over a folder of raw tables)
and ``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
