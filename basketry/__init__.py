"""Retail purchase analytics and next-purchase recommendation on Spark.

The library turns a table of invoice lines into cleaned purchases, sales
profiles, train/test splits, association rules, factor-model and item-vector
recommendations, and ranking metrics.  Every operator is a function from
DataFrames to DataFrames so that Catalyst plans the whole job.

Subpackages:

* ``sources``    -- typed readers and writers (parquet tables, CSV exports, web-shop sheets)
* ``functions``  -- column expressions shared by operators (array maths, histograms, labels)
* ``operators``  -- the relational and model operators
* ``plans``      -- end-to-end queries over a folder of tables, each ``(spark, data_dir)``
* ``streaming``  -- incremental versions of cleaning and sales aggregates
"""

__version__ = "0.1.0"
