"""lotline: property-listing extract and consolidation jobs on Spark.

The package turns two kinds of landed input into monthly CSV snapshots and
combined, residential-only tables:

* feed records and landed pages of a paged OData ``Property`` feed
  (``sources.feed_pages``, ``sources.live_feed``), and
* monthly CSV snapshot files, either as real files or as a table of CSV
  records (``sources.csv_records``).

Every step is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so Catalyst can prune, push down and pipeline the work.  The
end-to-end jobs live in ``plans``; the streaming variants in ``streaming``.
"""

from lotline.layouts import Layouts, load_layouts

__all__ = ["Layouts", "load_layouts"]
