"""Jobs that turn a raw document corpus into language-model training data.

Each module holds one operator with its own interface, and a ``*_job`` function
of ``(spark, tables_dir)`` that applies it to a whole table of that folder.
Code that runs inside tasks is shipped with the job, so executors need only
numpy, pandas, pyarrow and the tokenizer libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
