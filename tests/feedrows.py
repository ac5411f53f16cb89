"""Feed tables built from lines, for tests."""

from datetime import datetime

FEED_SCHEMA = "file_id long, line_no long, loaded_at timestamp_ntz, line string"


def feed_frame(spark, lines, file_id=1, loaded_at=datetime(2024, 2, 1, 6, 0)):
    """A feed table with one row per given line, numbered from 1."""
    rows = [(file_id, i + 1, loaded_at, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_SCHEMA)
