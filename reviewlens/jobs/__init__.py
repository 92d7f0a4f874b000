"""Jobs bound to stored feeds.

Each function takes a session and the folder that holds the feeds as ``<name>.parquet``
(``business``, ``review``, ``tip``, ``users``, ``caller_directory``, ``dialog_turn``), reads
them with their declared schemas, runs one query with its default parameters and returns the
result as a DataFrame. Jobs that write (loads, exports, streams, the recommender) put their
output under the session's shared folder (``spark.checkpoint.dir``).
"""
