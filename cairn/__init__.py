"""cairn: a multi-tenant personal knowledge store, computed as Spark jobs.

Free text becomes typed, validated and embedded entries; entries answer
filtered similarity searches and statistics; six relational domains
(household, calendar, meals, maintenance, contacts, job search) are loaded,
queried, updated and consolidated. Every job is a DataFrame or Structured
Streaming plan that serves all tenants at once.
"""

import sys

from pyspark import cloudpickle

# Python functions that run inside tasks (Arrow batch scorers, embedders) are
# shipped by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
