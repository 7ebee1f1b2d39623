"""Text preprocessing operators for language model training. `jobs` applies them to tables.

Document operators accept any DataFrame with a `text` column. Unless documented otherwise, they
return one row per input row and add their results as columns. Result columns overwrite input
columns of the same name; all other columns pass through. Null text is treated as an empty string,
and an empty input produces an empty result.

Task code is pickled by value, so the package does not need to be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
