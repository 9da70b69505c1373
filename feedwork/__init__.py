"""feedwork: Spark jobs for a card-payment, exchange-rate and sensor-telemetry monitor.

The library is a set of plain DataFrame functions. Raw topic rows (an envelope of
``msg_offset``, ``kafka_partition``, ``arrival_ts`` and a text payload) are turned
into typed rows by :mod:`feedwork.operators.ingest`; the other operator modules
build alerts, joins, running totals, signal smoothing, reports and exports on top
of them. Every operator works on a batch DataFrame, and the ones that make sense
on an unbounded feed also run on a Structured Streaming DataFrame
(:mod:`feedwork.streaming`). :mod:`feedwork.plans` holds the end-to-end jobs, each a
function of ``(spark, base_dir)`` that reads the landed tables under ``base_dir``.
"""

__version__ = "0.1.0"
