"""Planet type labels and HTTP request outcomes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Planet types, in priority order for matching against a description.
KNOWN_TYPES = ("Neptune-like", "terrestrial", "gas giant", "super Earth")
TYPE_LABELS = (*KNOWN_TYPES, UNKNOWN)

NOT_FOUND_STATUS = 404
_MIN_ERROR_STATUS = 400


def type_from_description(description: Column) -> Column:
    """Return the highest-priority type in a description (case-insensitive), or 'Unknown'."""
    text = F.lower(description)
    matches = [F.when(text.contains(label.lower()), label) for label in KNOWN_TYPES]
    return F.coalesce(*matches, F.lit(UNKNOWN))


def is_invalid_type(label: Column) -> Column:
    """Check whether the warehouse would reject a label. Null is allowed."""
    return label.isNotNull() & ~label.isin(*TYPE_LABELS)


def is_success_status(http_status: Column) -> Column:
    """Check whether a request succeeded. A null status indicates a timeout."""
    return http_status.isNotNull() & (http_status < _MIN_ERROR_STATUS)


def fetch_outcome(http_status: Column) -> Column:
    """Classify an HTTP status as 'ok', 'timeout', 'not_found' or 'error'."""
    return (
        F.when(is_success_status(http_status), "ok")
        .when(http_status.isNull(), "timeout")
        .when(http_status == NOT_FOUND_STATUS, "not_found")
        .otherwise("error")
    )
