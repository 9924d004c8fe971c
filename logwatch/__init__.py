"""logwatch: PySpark jobs for web request and login logs.

The package turns raw topic messages into typed tables, ranks hot pages over
sliding event-time windows, finds runs of failed logins, raises alerts from
rules that change at run time, and publishes serving tables.  Every operator
is a plain function over DataFrames, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
