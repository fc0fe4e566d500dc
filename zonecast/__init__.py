"""zonecast: taxi-demand zones and surcharge models as Spark DataFrame jobs.

The library answers two questions about taxi pickups:

* where demand is highest for a two-hour slot and weekday: pickup points are
  clustered into zones with k-means, then zones are ranked with a smoothed
  naive Bayes model over (slot, weekday);
* which improvement surcharge (0.3, 0.0 or -0.3) a trip carries: one-vs-rest
  logistic models on pickup longitude, latitude and fractional hour.

Sub-packages:

* ``functions``  column expressions (time parsing, distances, margins);
* ``sources``    declared schemas, readers, sinks and the shared work folder;
* ``operators``  DataFrame-in, DataFrame-out building blocks;
* ``plans``      end-to-end jobs that take ``(spark, data_dir)``;
* ``streaming``  Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
