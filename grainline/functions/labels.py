"""Labels used in scoring responses."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TUMOR = "tumor"
NO_TUMOR = "no_tumor"
# Logged in place of a prediction when a call fails.
UNKNOWN = "unknown"

# Aliases that models may use for the two classes.
TUMOR_NAMES = ("1", "tumor", "yes", "True")
NO_TUMOR_NAMES = ("0", "no_tumor", "no", "False")


def to_response_label(class_name: Column) -> Column:
    """Map a model's class name to a response label. Unrecognized names pass through unchanged."""
    name = class_name.cast("string")
    return (
        F.when(name.isin(*TUMOR_NAMES), TUMOR)
        .when(name.isin(*NO_TUMOR_NAMES), NO_TUMOR)
        .otherwise(name)
    )
