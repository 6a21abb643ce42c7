"""Named jobs and reports. Each public function takes ``(spark, data_dir, ...)``, reads
the tables it needs from ``data_dir`` and returns a DataFrame; the ``*_of`` functions
next to them take DataFrames, for use on any source, batch or stream."""
