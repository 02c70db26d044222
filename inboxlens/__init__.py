"""inboxlens: email-campaign analytics on Spark DataFrames.

The library turns three raw tables from an email service provider's export
(recipient activity, campaigns and list members) into duplicate reports,
open/click/bounce funnels, engagement cohorts, clicks by campaign frequency,
list performance and growth, a per-campaign feature table, and the models fitted
on it.  Every job is a lazy Spark plan over DataFrames; nothing large is
collected to the driver.

Layout:

* ``inboxlens.sources``    -- reading the tables with declared schemas.
* ``inboxlens.functions``  -- column expressions (calendar months, ratios, labels).
* ``inboxlens.operators``  -- DataFrame -> DataFrame building blocks and reports.
* ``inboxlens.models``     -- correlations, logistic regression and the decision tree.
* ``inboxlens.streaming``  -- Structured Streaming versions of the activity reports.
* ``inboxlens.plans``      -- runnable jobs ``job(spark, data_dir)`` wiring it all up.
"""

__version__ = "0.1.0"
