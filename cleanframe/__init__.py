"""cleanframe: a Spark-native data-quality and cleansing engine.

Raw commerce files land as untyped text.  cleanframe profiles them, repairs
them with audited rules, records every finding in an issue log and an orphan
registry, and publishes typed tables whose keys have been validated.  All of
the work is expressed with DataFrame operations so that Catalyst plans it and
executors run it; nothing passes through the driver but scalars.
"""

__version__ = "0.1.0"
