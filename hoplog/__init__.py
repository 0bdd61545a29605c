"""hoplog: Spark jobs for analysing emulated inter-domain routing testbed experiments.

The library turns per-device timing logs, checkpoint logs, reachability files,
resource-usage exports, AS-level network graphs and topology descriptions into
latency metrics, stage breakdowns, convergence times, lineage trees, usage
summaries and validated topology tables.  Every job is a plain
``DataFrame -> DataFrame`` function that Spark plans, partitions and scales;
many experiment runs are handled in one pass because every table carries its
``run`` (logs) or ``graph`` / ``topo`` (graphs) key.
"""

__version__ = "0.1.0"
