"""cairn: Spark-native analytics for mountain trails and hiker GPS telemetry.

Trails are cut into segments with length, slope and curvature; tracker pings and
reported emergencies are snapped to their nearest segment and turned into
traffic and incident rates; segments are clustered by difficulty, models are
tuned, saved and used for scoring; hikers that go off track or get stuck are
detected in batch and as streams.  Every step is a DataFrame transformation.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
