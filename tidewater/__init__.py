"""tidewater: a Spark library for periodic market snapshots.

Raw API pages land in a replayable Bronze layer of JSON envelopes, are cleaned into
typed Silver versions, modelled as a Gold star schema (coin dimension, timestamp
dimension, snapshot fact) with dense first-seen surrogate keys, published to warehouse
tables by full refresh, and answered by dashboard queries.

Every operator is a function from DataFrames to DataFrames with column names as
parameters; only the modules in ``sources``, ``sinks``, ``plans`` and ``streaming`` do I/O.
"""

__version__ = "0.1.0"
