"""tessera: Spark-native batch analytics for text, sparse matrices and trade candles.

Every operator is a lazy ``DataFrame -> DataFrame`` function that chains with
``DataFrame.transform``; readers and writers for the matching text formats live
in :mod:`tessera.sources` and :mod:`tessera.sinks`, complete jobs in
:mod:`tessera.plans` and incremental variants in :mod:`tessera.streaming`.
"""

__version__ = "0.1.0"
