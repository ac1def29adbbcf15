"""meterflow: trip-record analytics on Spark DataFrames.

Raw metered taxi trips land month-partitioned (Bronze), are cleaned by
validity rules (Silver) and summarised by month, pickup zone and directed
route (Gold).  Reports rank zones and corridors and track demand over time.
Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark
built-ins, so Catalyst plans the whole chain; only the writers in
``meterflow.sources`` and the runs in ``meterflow.plans`` start jobs.
"""

__version__ = "0.1.0"
