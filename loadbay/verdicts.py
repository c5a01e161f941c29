"""Event and file status values used in reports and logs."""

# Validation gate statuses.
MISSING_DETAILS = "missing_details"
UNKNOWN_FOLDER = "unknown_folder"
UNSUPPORTED_FORMAT = "unsupported_format"
PROCESSING_ERROR = "processing_error"
INVALID_SCHEMA = "invalid_schema"
ADMITTED = "admitted"

# Additional statuses from an ingestion run.
OUTSIDE_RAW = "outside_raw"
FAILED = "failed"
LOADED = "loaded"

# Final run statuses of a loaded file.
SUCCEEDED = "succeeded"
UNARCHIVED = "unarchived"

# Files with these statuses are moved from the landing zone to quarantine.
QUARANTINE_STATUSES = (INVALID_SCHEMA, PROCESSING_ERROR)

# Response codes of the validation gate. An invalid header returns 200 because the check completed.
STATUS_CODES = {
    MISSING_DETAILS: 500,
    UNKNOWN_FOLDER: 400,
    UNSUPPORTED_FORMAT: None,
    PROCESSING_ERROR: 500,
    INVALID_SCHEMA: 200,
    ADMITTED: 200,
}

# Error names for events that cannot be routed.
MISSING_DETAILS_ERROR = "MissingFileDetailsError"
UNKNOWN_FOLDER_ERROR = "InvalidFileTypeError"


def describe_error(error: Exception) -> str:
    """Format an exception for logs and notifications, without the JVM stack trace."""
    message = str(error).split("\n\tat ", 1)[0]
    return f"{type(error).__name__}: {message}"
