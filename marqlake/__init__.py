"""marqlake: a Spark lakehouse for monthly vehicle sales by manufacturer.

Raw feed rows are gated against a declarative sales contract into a typed
bronze history or a quarantine.  Bronze is published twice: as a
year-partitioned analytical table (silver) and as a keyed lookup table
(one row per manufacturer and month).  Gold views, serving queries, feed
audits and streaming jobs sit on top.  Everything is expressed with the
DataFrame API so that Catalyst plans it and the work scales with the
cluster.

Layout:
    sources/    table schemas and readers
    functions/  column-expression helpers (contract rules, keys, labels)
    operators/  pure DataFrame -> DataFrame operators
    plans/      jobs that read a table folder, run operators and write sinks
    streaming/  Structured Streaming versions of the ingest and refresh jobs
"""

__version__ = "0.1.0"
