"""eventide: a PySpark warehouse and report engine for web and app event exports.

The nested daily event export of an analytics property is flattened into a star
schema (an event fact, an item fact, a session fact, two key/value bridges and
seven dimensions), kept current by idempotent date-window reloads that pick up
late data, audited by data-quality rules, and queried for acquisition reports:
users, sessions, conversion and revenue by first-touch source, device and
country, with period-over-period comparisons, rankings and channel quality.

Layout:

* ``sources``    reading the raw export and the load-call log by field name
* ``functions``  column builders: hashed keys, parameter lookup, channel rules,
  measure arithmetic with empty-value rules
* ``operators``  DataFrame -> DataFrame building blocks (flattening, dimensions,
  sessions, star joins, KPIs, comparisons, reports, quality rules, analyses)
* ``plans``      jobs that read and write a warehouse folder, and saved queries
  that run a report end to end from an export folder
* ``streaming``  Structured Streaming jobs over the streaming (intraday) export
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
