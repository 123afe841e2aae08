"""netlens: network-operations analytics on Spark.

Resolves dirty ticket configuration items to inventory devices, correlates
incidents with the telemetry, syslog and change windows that preceded them,
maintains incremental hourly rollups and device history, serves metrics by
dimension and time, and runs data-quality gates. Everything is expressed as
DataFrame transformations so Catalyst plans and Spark distributes the work.
"""

from netlens.config import Params

__all__ = ["Params"]
