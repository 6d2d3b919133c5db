"""paidtrail: marketing attribution and campaign analytics as PySpark DataFrame transforms.

The library turns a website visit log, a CRM lead export and ad-platform spend
exports into a last-paid-click attribution mart, campaign performance tables,
traffic and spend breakdowns, conversion funnels, unit economics and
time-to-lead statistics.  Every transform is a plain DataFrame-to-DataFrame
function built from Spark's native column expressions, so Catalyst plans it and
the same code runs on a laptop or a cluster.

Subpackages:

* ``sources``   -- declared schemas, validated readers and the CSV / table sinks.
* ``functions`` -- column expressions: calendar buckets, exact money ratios, predicates.
* ``operators`` -- the transforms themselves (attribution, funnels, spend, reports, ...).
* ``plans``     -- end-to-end jobs that read tables from a folder and run the operators.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
