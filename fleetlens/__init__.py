"""fleetlens: fleet-wide database telemetry and ingestion data-quality reports on Spark.

Every report is a plain function from DataFrames to a DataFrame. Reports over
statistics snapshots take an explicit ``as_of`` (default: the newest sample in
the input) and keep their thresholds as keyword parameters.
"""

from fleetlens.session import get_session

__all__ = ["get_session"]
