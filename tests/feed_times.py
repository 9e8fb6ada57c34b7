"""Times of the made-up test rows."""

from datetime import datetime, timezone

EPOCH = 1690582040  # fixture times are seconds after this instant


def utc(seconds: float) -> datetime:
    return datetime.fromtimestamp(EPOCH + seconds, tz=timezone.utc)
