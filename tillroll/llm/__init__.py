"""Text preprocessing for language model training. See ``README.md`` in this directory.

* Filtering: ``quality_rules``, ``perplexity``, ``toxicity``, ``licenses``, ``decontamination``.
* Deduplication: ``jaccard``, ``substrings``.
* Metrics and data mixing: ``interpolation``, ``token_files``, ``mixing``.
* ``queries`` applies these to a data directory. The other modules are shared utilities.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
