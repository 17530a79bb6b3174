"""probewise: exact unique-visitor analytics over database change logs, on Spark.

Turns captured row-change records into typed sightings, enriches them from a
frozen or time-versioned probe-to-project dimension, and counts distinct
devices per key over tumbling windows, in batch and as a resumable stream.
"""
