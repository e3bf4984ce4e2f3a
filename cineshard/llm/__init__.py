"""Text preprocessing for language model training: filtering, deduplication, mixing and packing.

All operators follow these conventions:

* Null text is treated as an empty string. Null ids sort last.
* Operators that return their input rows preserve all input columns. An output column overwrites
  an input column of the same name; no other name collisions are possible.
* Intermediate results are written under ``spark.checkpoint.dir``, so losing an executor reruns
  only the tasks it was running.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
