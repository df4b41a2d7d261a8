"""Football match-event analytics on Apache Spark.

The package turns a raw match-event feed (events, qualifier tags, statistic
type lists and match listings) into possession chains, classified events,
pitch zones, match/team/player dimensions, per-match team and player
summaries, season tables, expected-threat and expected-goals values, and data
quality reports.  Every transformation is a ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans the whole job.

Sub-packages:

* ``touchline.sources``   - explicit source schemas, readers, table sinks
* ``touchline.functions`` - column-level helpers (text tests, tag tests, pitch maths)
* ``touchline.operators`` - the models and analyses, one module per topic
* ``touchline.plans``     - runnable jobs: full rebuild, incremental refresh, queries
* ``touchline.streaming`` - Structured Streaming form of the match tables
"""

__version__ = "0.1.0"
