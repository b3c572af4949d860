"""cairn: a Spark-native collector and analytics engine for multi-tenant web events.

Raw collection requests are validated, attributed to tenants, flattened,
redacted and stored in a Parquet event log; reports, exports, retention,
privacy maintenance, rate-limit replay and load/monitor telemetry run as
DataFrame jobs over that log.  Operators are plain ``DataFrame -> DataFrame``
functions (``cairn.operators``); ``cairn.plans`` wires them to tables on disk.
"""

__version__ = "0.1.0"
