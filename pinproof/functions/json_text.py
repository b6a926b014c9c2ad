"""JSON parsing that preserves the original text of each value.

By default, ``from_json`` reformats numbers (0.50 becomes 0.5), cannot distinguish an object from a
string that looks like one, and ignores trailing content after the first value. To avoid this, a
single regex pass rewrites each number and boolean as a string such as ``<marker>0.50<marker>`` and
prefixes each ambiguous string value with two markers before parsing. Keys are left unchanged. A
sentinel is also appended, which the parser reaches only if the input is exactly one value.
``with_members`` strips the markers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from pinproof.functions.sql import let_sql

# A Unicode noncharacter, reserved by the standard for internal use.
_MARKER = "\ufdd0"

# Parser options that disable Spark's extensions to the JSON grammar.
_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": f"{_MARKER}unparsed{_MARKER}",
}
_STRICT_SQL = "map({})".format(
    ", ".join(f"'{k}', '{v}'" for k, v in _STRICT_OPTIONS.items())
)

JSON_NUMBER = r"-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+"
_CHARACTERS = r'(?:[^"\\]++|\\.)*+'
_KEY = rf'"{_CHARACTERS}"\s*+:'
_UNAMBIGUOUS = rf'(?:"(?![{{\[\\{_MARKER}]){_CHARACTERS}"|[^"0-9tf-]++|{_KEY})*+'
_BARE_VALUE = rf"({JSON_NUMBER}|true|false)(?=\s*+[,\]}}])"
_NEXT_VALUE_TO_MARK = rf'\G({_UNAMBIGUOUS})(?:{_BARE_VALUE}|"({_CHARACTERS})")'


def _marked_sql(text: str) -> str:
    return f"""regexp_replace({text}, r'{_NEXT_VALUE_TO_MARK}', '$1"{_MARKER}$2{_MARKER}$3"')"""


def _parse_with_sentinel_sql(
    text: str, data_type: str, sentinel: str, sentinel_check: str
) -> str:
    """Parse ``[text, sentinel]`` and return the first element if only the sentinel follows it."""
    parsed = f"from_json(concat('[', {text}, ',{sentinel}]'), 'ARRAY<{data_type}>', {_STRICT_SQL})"
    is_single_value = f"size(pair) = 2 AND get(pair, 1){sentinel_check}"
    return let_sql("pair", parsed, f"IF({is_single_value}, get(pair, 0), NULL)")


def parse_object_sql(text: str, fields: str) -> str:
    """Parse exactly one JSON object into a struct of unmarked ``fields``; null if invalid."""
    struct = f"STRUCT<{fields}, _end: STRING>"
    return _parse_with_sentinel_sql(
        text, struct, f'{{"_end":"{_MARKER}"}}', f"._end = '{_MARKER}'"
    )


def parse_array_sql(text: str) -> str:
    """Parse exactly one JSON array into marked elements; null if invalid."""
    marked = _marked_sql(text)
    return _parse_with_sentinel_sql(
        marked, "ARRAY<STRING>", f'["{_MARKER}"]', f" = array('{_MARKER}')"
    )


def parse_value_sql(text: str) -> str:
    """Parse exactly one JSON value into its marked form; null if invalid."""
    return _parse_with_sentinel_sql(
        _marked_sql(text), "STRING", f'"{_MARKER}"', f" = '{_MARKER}'"
    )


def is_object_sql(marked: str) -> str:
    """Check whether a marked value is a JSON object. The result is never null."""
    return f"coalesce(startswith({marked}, '{{'), false)"


def parse_object_members(marked: str, schema: DataType | str) -> Column:
    """Parse a marked object into a struct or map of strings, preserving the markers."""
    return F.from_json(marked, schema, _STRICT_OPTIONS)


def with_members(
    df: DataFrame, keys: Sequence[str], aliases: Sequence[str]
) -> DataFrame:
    """Replace the marked ``object`` column with one text column per key, named by ``aliases``."""
    schema = StructType([StructField(key, StringType()) for key in keys])
    other_cols = [name for name in df.columns if name != "object"]
    # Use a single lambda for all columns; one copy per column is slow to plan and compile.
    texts = (
        f"transform(array({', '.join(aliases)}), member -> {plain_text_sql('member')})"
    )
    return (
        df.select(
            *other_cols,
            F.inline(F.array(parse_object_members("object", schema))).alias(*aliases),
        )
        .selectExpr(*other_cols, f"{texts} AS texts")
        .selectExpr(
            *other_cols, *(f"texts[{i}] AS {name}" for i, name in enumerate(aliases))
        )
    )


def plain_text_sql(marked: str) -> str:
    """Convert a marked value to text: strings decoded, numbers verbatim, nested values compact."""
    marker_regex = rf'(?<!\\)(?!{_KEY})(?:"{_MARKER}([^{_MARKER}]++){_MARKER}"|("){_MARKER}{_MARKER})'
    nested = _decode_surrogate_pairs_sql(
        f"regexp_replace({marked}, r'{marker_regex}', '$1$2')"
    )
    return f"""
        CASE WHEN startswith({marked}, '{_MARKER}{_MARKER}') THEN substring({marked}, 3)
             WHEN startswith({marked}, '{_MARKER}') THEN replace({marked}, '{_MARKER}')
             WHEN startswith({marked}, '{{') OR startswith({marked}, '[') THEN {nested}
             ELSE {marked} END
    """


def _decode_surrogate_pairs_sql(text: str) -> str:
    """Decode the escaped surrogate pairs that Spark emits for emoji in nested values.

    Everything else is escaped again, so parsing the text as a JSON string changes only those pairs.
    """
    high, low = "uD[89AB]..", "uD[C-F].."
    escape_regex = rf'"|\\(?!{high}\\{low}|(?<=\\{high}\\){low})'
    escaped = rf"regexp_replace({text}, r'{escape_regex}', r'\\$0')"
    return f"""get_json_object(concat('["', {escaped}, '"]'), '$[0]')"""


def value_type_sql(marked: str) -> str:
    """Infer the narrowest type for a marked value: bigint, double, boolean or string."""
    token = f"replace({marked}, '{_MARKER}')"
    return f"""
        CASE WHEN {marked} IS NULL THEN NULL
             WHEN startswith({marked}, '{_MARKER}{_MARKER}') OR NOT startswith({marked}, '{_MARKER}')
             THEN 'string'
             WHEN {token} IN ('true', 'false') THEN 'boolean'
             WHEN {marked} RLIKE '[.eE]' OR try_cast({token} AS BIGINT) IS NULL THEN 'double'
             ELSE 'bigint' END
    """
