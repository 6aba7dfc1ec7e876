"""Catalogue engine on Spark.

Turns saved listing pages and worker record files of a wholesale catalogue into a
clean, deduplicated product feed, and plans the searches that cover the catalogue.

Layout:
    functions/  Column -> Column rules (cleaning, URLs, codecs, HTML parsing helper)
    operators/  DataFrame -> DataFrame steps (spool parsing, cards, dedup, joins, buckets)
    sources/    readers and writers (spools, snapshots, ledgers, the published CSV)
    plans/      whole jobs over a folder of tables
    streaming/  resumable Structured Streaming ingestion
"""

import sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's Python helpers (pandas UDFs, the HTML parser) with the tasks that
# use them, so executors need not have the package installed.
_cloudpickle.register_pickle_by_value(sys.modules[__name__])
