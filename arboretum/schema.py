"""The census record layout shared by every job.

A census record has 15 positional fields: six continuous attributes, eight
nominal attributes and the income class. The feature vector used by the trees
takes the continuous attributes first and the nominal ones after them, so a
vector slot is not the field's position in the text line.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 15 census fields in their fixed positional order, with their types.
CENSUS_FIELDS: list[tuple[str, T.DataType]] = [
    ("age", T.IntegerType()),
    ("work_class", T.StringType()),
    ("fnlwgt", T.IntegerType()),
    ("education", T.StringType()),
    ("education_num", T.IntegerType()),
    ("marital_status", T.StringType()),
    ("occupation", T.StringType()),
    ("relationship", T.StringType()),
    ("race", T.StringType()),
    ("sex", T.StringType()),
    ("capital_gain", T.IntegerType()),
    ("capital_loss", T.IntegerType()),
    ("hours_per_week", T.IntegerType()),
    ("native_country", T.StringType()),
    ("income", T.StringType()),
]

FIELD_NAMES: list[str] = [name for name, _ in CENSUS_FIELDS]
LABEL = "income"

# Continuous attributes, in feature-slot order (slots 0-5).
NUMERIC: list[str] = [
    "age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week",
]
# Nominal attributes, in feature-slot order (slots 6-13).
NOMINAL: list[str] = [
    "work_class", "education", "marital_status", "occupation",
    "relationship", "race", "sex", "native_country",
]
# The 14 feature attributes in slot order.
FEATURES: list[str] = NUMERIC + NOMINAL
# String fields of the record: the nominal attributes and the class.
STRING_FIELDS: list[str] = [n for n, t in CENSUS_FIELDS if isinstance(t, T.StringType)]

# The two classes, as they read after cleaning.
POSITIVE_CLASS = ">50K"
NEGATIVE_CLASS = "<=50K"

# Text that marks the banner line of a test file.
BANNER_MARKER = "|1x3 Cross"
# Separator between fields of a census text line.
FIELD_SEPARATOR = ", "
# Marker of an unknown value.
UNKNOWN = "?"

# Seed of the keyed split and of tree fitting.
SEED = 42
# The smallest bin count a tree uses; the largest declared cardinality.
MIN_BINS = 41
# Depths compared by model selection.
SWEEP_DEPTHS: tuple[int, ...] = (3, 5, 7, 9)

# Columns of the typed respondents table and their types.
RESPONDENT_COLUMNS: list[tuple[str, T.DataType]] = (
    [("person_id", T.LongType()), ("household_id", T.LongType()),
     ("state_code", T.StringType()), ("dataset", T.StringType())]
    + CENSUS_FIELDS
    + [("interviewed_at", T.TimestampNTZType()), ("loaded_at", T.TimestampNTZType())]
)

# Columns of a clean census record, as load_census_table returns them.
CLEAN_COLUMNS: list[str] = (
    ["person_id", "household_id", "state_code", "dataset"] + FIELD_NAMES + ["interviewed_at"]
)


def census_struct() -> T.StructType:
    """The 15 census fields as a struct type."""
    return T.StructType([T.StructField(n, t, True) for n, t in CENSUS_FIELDS])
