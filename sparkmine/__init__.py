"""sparkmine: batch text indexing, lookup joins, itemset mining and price-curve
clustering as Spark DataFrame jobs.

The package is organised by role:

* ``sparkmine.sources``   readers that turn raw text lines into typed rows, and writers
* ``sparkmine.functions`` column expressions and small helpers shared by operators
* ``sparkmine.operators`` DataFrame-in, DataFrame-out operators
* ``sparkmine.plans``     end-to-end jobs over a folder of tables, and command-line entry points
* ``sparkmine.streaming`` Structured Streaming versions of the index, item and order jobs
"""

__version__ = "0.1.0"
