"""telemetry_frames: Spark metrics prepared and published as DataFrame jobs.

Tables or streams of instrument observations and JMX dumps from many
processes become readings, metric families, addressed samples, push
payloads and the push gateway's series table. See the README for the map of
modules and functions.
"""

__version__ = "0.1.0"
