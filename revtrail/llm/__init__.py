"""Operators for preparing training data for language models.

The functions that run inside tasks are shipped to the workers with the tasks, so the
package need not be installed on every machine.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
