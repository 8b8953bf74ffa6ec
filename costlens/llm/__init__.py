"""Operators that turn a raw text corpus into training data.

Each module holds one operator as a general function of DataFrames;
``costlens.llm.queries`` applies them to whole tables. Nothing else in the
library imports this subpackage.

==================  ===========================================================
``language``        language by fused evidence: text, markup, address, host
``quality``         quality classifier on subword embeddings
``neighbours``      nearest neighbours by rotated one-bit codes
``line_runs``       repeated line runs by prefix doubling
``toxicity``        convolutional text classifier
``leaks``           benchmark passages found in a latent semantic space
``fingerprints``    near copies by SimHash and covering codes
``packing``         fixed-length sequences at target source proportions
``secrets``         credentials, judged by who else owns a copy
``surrogates``      personal data replaced by consistent stand-ins
``phrases``         word pairs and triples that belong together, mined from a sample
``rules``           quality rules kept as bits, with versioned policies
``periodic``        passages that repeat the same words over and over
==================  ===========================================================
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
