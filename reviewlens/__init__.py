"""Review analytics on Spark.

Batch, machine-learning and streaming jobs over the feeds of a local-business review site
(businesses, reviews, tips, users) and of a phone assistant that answers business searches
(caller directory, dialog turns). Every job is a function from DataFrames to DataFrames; the
``jobs`` package binds them to tables stored in a folder.
"""

__version__ = "0.2.0"
