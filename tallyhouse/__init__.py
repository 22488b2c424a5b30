"""Business reports, activity streaks, price signals and segmentation as PySpark jobs.

* ``functions``: column expressions (money, dates, labels, JSON, noise).
* ``operators``: dataset-agnostic DataFrame transformations.
* ``sources``: file readers and storage for tables that jobs maintain.
* ``plans``: reports and batch jobs, one package per domain.
* ``streaming``: jobs that update the same results incrementally as files arrive.
"""

__version__ = "0.1.0"
