"""roadlens: road-sensor traffic analytics on Apache Spark.

Sensors on city roads publish JSON readings to a topic.  roadlens lands them in
a raw lake foldered by date and zone, computes zone, road and congestion
metrics, publishes snapshots and an append-only metric history, and answers
dashboard, panel, data-quality and live questions over all of it.  Every job is
a DataFrame or Structured Streaming plan, so Catalyst and the cluster do the
heavy lifting.
"""

__version__ = "0.1.0"
