"""orderwash: clean, account for and report on messy order data with Spark.

The library turns a raw order feed, a versioned customer export and a product
list into clean orders, an orphan quarantine and a data-quality ledger, then
answers revenue questions over the clean orders.  Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans and distributes the work; only sinks and explicit checks run
actions.
"""

__version__ = "0.1.0"
