"""Message formatting for success and failure notifications."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loadbay.functions.object_keys import build_object_uri
from loadbay.verdicts import FAILED, LOADED, SUCCEEDED, UNARCHIVED

# Subscribers to success notifications expect this prefix, followed by the file's URI.
SUCCESS_MESSAGE_PREFIX = "Successfully processed file: "


def format_outcome_message(bucket: Column, key: Column, cause: Column) -> Column:
    """Return a success message with the file URI if `cause` is null, else a JSON error payload."""
    success = F.concat(F.lit(SUCCESS_MESSAGE_PREFIX), build_object_uri(bucket, key))
    failure = F.to_json(
        F.struct(bucket.alias("bucket"), key.alias("key"), cause.alias("cause"))
    )
    return F.when(cause.isNull(), success).otherwise(failure)


def derive_run_status() -> Column:
    """Derive the run status from `outcome` and `move_error`. Success requires an archived file."""
    archive_status = F.when(F.isnull("move_error"), SUCCEEDED).otherwise(UNARCHIVED)
    return F.when(F.col("outcome") == LOADED, archive_status).otherwise(FAILED)
