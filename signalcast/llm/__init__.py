"""Preprocessing of crawled pages and raw documents into training data for language models.

Documents are rows with ``doc_id`` and ``text``; pages are rows with ``page_id``, ``url`` and ``html``.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
