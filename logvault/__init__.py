"""logvault: archive multi-schema Kafka topics into tables, decode them, and replay them.

The library is a set of ``DataFrame -> DataFrame`` functions with I/O only at the
edges:

* ``logvault.sources``   read envelopes (Kafka or a Parquet folder), tables and landing files
* ``logvault.functions`` column expressions: frame split, key text, UTF-8 checks, Avro codec UDFs
* ``logvault.operators`` table jobs: registry lookups, decoding, compaction, replay, profiling
* ``logvault.streaming`` Structured Streaming jobs with checkpoints (ingest, dedup, counts)
* ``logvault.plans``     named jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"
