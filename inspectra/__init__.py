"""Vehicle-inspection analytics on Spark.

Raw inspection logs and their masters are profiled, cleaned, checked against
data-quality rules, modelled as a star schema and summarised into reporting
marts, as lazy DataFrame operators (``inspectra.operators``), scans and sinks
(``inspectra.sources``), column functions (``inspectra.functions``), layer
jobs (``inspectra.plans``) and streaming jobs (``inspectra.streaming``).
"""

__version__ = "0.1.0"
