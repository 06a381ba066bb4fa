"""flowlens: network-flow analytics and anomaly detection as Spark jobs.

Packets (from captures or a packet table) become bidirectional flow records; flow tables are
cleaned, profiled, encoded, scaled and reduced; detectors are trained, evaluated, saved and used to
score flows from a topic or a live packet stream.
"""
