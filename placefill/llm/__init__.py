"""Turn raw web pages and documents into training data for language models.

==================  ==========================================================================
``main_text``       main content extraction using a graphical model over the DOM tree
``url_filter``      URL allowlists and blocklists backed by Bloom filter cascades
``quality``         rule-based quality filters, ordered for early rejection
``toxicity``        subword classifier for toxic text
``licenses``        fuzzy license notice detection with match spans
``fingerprints``    SimHash fingerprints and exact neighbour search within a Hamming radius
``near_duplicates`` near-duplicate clustering and deduplication
``surrogates``      consistent pseudonymization of PII and secrets
``mixing``          source interleaving according to target weights
``packing``         fixed-length token sequence packing with little padding
==================  ==========================================================================
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
