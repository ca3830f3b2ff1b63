"""citytrace: Spark jobs that turn raw city transport feeds into clean tables.

Raw vehicle positions, fare taps, bike events, plate reads, road detectors,
phone-signalling counts, weather grids and video-analytics messages are parsed,
validated, typed, looked up against dimensions, deduplicated and written as
partitioned tables. Every job is a DataFrame transform, so Catalyst plans it and
the same code serves batch loads and Structured Streaming.

Layout:
  functions/  column expressions (times, geometry, pseudonyms, text fields)
  operators/  DataFrame -> DataFrame building blocks (parsing, dedup, lookups,
              zone matching, visits)
  sources/    readers for landed tables, landing folders, charsets, messages
  sinks/      partitioned, rerunnable and keyed writers
  streaming/  checkpointed streaming jobs built from the same operators
  plans/      one function per named job, taking (spark, data_dir)
"""

__all__ = ["config"]
