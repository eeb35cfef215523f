"""Supply lead-time analytics on Spark.

The package estimates how long goods take to reach a retailer's warehouses,
from suppliers and from other warehouses. It keeps a rolling receipt history
up to date from a landed feed, in batch or with Structured Streaming, and
computes the published reports (a lead-time band per route and offer, a chart
point per supplier route) plus the analysts' decile tables, summaries and
profiles. Everything runs as DataFrame plans; see ``leadtime.jobs`` for the
jobs that run over a folder of tables.
"""

__version__ = "0.1.0"
