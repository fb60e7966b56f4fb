"""End-to-end jobs. Each validates its inputs before writing and publishes its outputs atomically.

A job returns its output folder, which ``storage.releases.get_latest_release`` can look up later. The
six business modules also write a JSON document named ``summary``, from which the dashboard is built.
"""

SUMMARY = "summary"

# Name under which a job reports the optional columns missing from its inputs.
ABSENT_COLUMNS = "absent_columns"
