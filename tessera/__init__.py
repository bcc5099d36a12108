"""tessera: batch and streaming analytics over product catalogues and player ratings on Spark.

The library is a set of composable ``DataFrame -> DataFrame`` functions (``operators``,
``functions``), readers and writers (``sources``), named jobs over the catalogue, ratings,
drop-feed and country tables (``plans``) and their continuous versions (``streaming``).
Every function builds a lazy Spark plan; nothing is collected to the driver.
"""

__version__ = "0.1.0"
