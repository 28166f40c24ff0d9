"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own DataFrame interface;
``queries`` applies them to the tables of a data folder. Python workers need
this package, too: install it on the cluster or ship it with ``--py-files``.
"""

import sys

from carecurve.session import ship_with_tasks

ship_with_tasks(sys.modules[__name__])
