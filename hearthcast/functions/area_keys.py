"""Parse area keys into a code and a name.

Sources format the same area as ``009_Name``, ``009 Name`` or plain ``Name``. The code is the
leading digits, provided they are followed by an underscore or a space.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_AREA_CODE_PATTERN = r"\A([0-9]+)[_ ]"


def area_code(key: str | Column) -> Column:
    """Return the area code as a string, or null if the key has none."""
    return F.nullif(F.regexp_extract(key, _AREA_CODE_PATTERN, 1), F.lit(""))


def extract_area_name(key: str | Column) -> Column:
    """Return the key with its area code prefix, if any, removed."""
    return F.regexp_replace(key, _AREA_CODE_PATTERN, "")
