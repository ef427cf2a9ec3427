"""feedloom: a PySpark library for harvesting a paged scholarly-paper feed into clean
tables and for running chat-model inference over rows.

Every job is a function from DataFrames to a DataFrame, built from Spark's
built-in functions so Catalyst can prune, push down and code-generate it.
Python runs inside tasks only where the work is a remote call or a tokenizer.

Subpackages:

* ``functions``: column expressions (text cleaning, dates, URL encoding, JSON wire shapes).
* ``sources``: raw table schemas, feed XML parsing, transports, the raw zone and JDBC.
* ``operators``: the feed, papers, chat, reply-stream and link jobs.
* ``streaming``: Structured Streaming jobs over the chunk log.
* ``plans``: one entry point per job, taking a session and the folder of raw tables.
"""

__version__ = "0.1.0"
