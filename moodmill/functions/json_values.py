"""Type inspection and type-aware conversion for JSON values stored as Spark variants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PLAIN_DECIMAL = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)\z"

# Maps the first three letters of a variant's Spark SQL type to its JSON type.
_JSON_TYPES = {
    "VOI": "null",
    "BOO": "boolean",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "STR": "string",
    "ARR": "array",
    "OBJ": "object",
}


def json_type(value: Column) -> Column:
    """Return the JSON type name, or SQL NULL if the value is missing.

    The name is one of null, boolean, number, string, array or object.
    """
    type_map = F.create_map(
        *(F.lit(part) for entry in _JSON_TYPES.items() for part in entry)
    )
    return F.try_element_at(type_map, F.substring(F.schema_of_variant(value), 1, 3))


def json_number(value: Column) -> Column:
    """Cast a JSON number or plain decimal string to double. Return null for other values."""
    value_type = json_type(value)
    is_decimal_string = (value_type == "string") & value.try_cast("string").rlike(
        _PLAIN_DECIMAL
    )
    return F.when(
        (value_type == "number") | is_decimal_string, value.try_cast("double")
    )
