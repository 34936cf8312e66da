"""cadence: a PySpark warehouse for music-streaming listening data.

The library turns raw JSON activity logs and song catalogue files into a typed
staging layer and a star schema (songplays, users, songs, artists, time), answers
popularity and engagement questions over it, and profiles and audits any table.

Layout:

- ``cadence.specs``      table definitions as plain data (types, widths, keys, layout)
- ``cadence.sources``    readers: raw tables, JSON lines, object-store manifests
- ``cadence.functions``  column expressions shared by the jobs
- ``cadence.operators``  DataFrame -> DataFrame building blocks
- ``cadence.plans``      runnable jobs over a folder of input tables, some of which write
- ``cadence.streaming``  Structured Streaming versions of the loads and facts
"""

__version__ = "0.1.0"
