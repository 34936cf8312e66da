"""Typed loading of JSON-lines text, with a reason for every rejected line.

A line is accepted when, trimmed of white space, it is exactly one JSON
object; blank lines are skipped.  Values then convert to the column types of a
:class:`~cadence.specs.TableSpec`: text is kept unchanged; a numeric column
takes a JSON number or a string holding one, ``""`` gives NULL, and anything
else (or a fraction in an integer column) rejects the line as ``bad_value``.

The whole check is one ``from_json`` per line: the trimmed line is wrapped in
``[ ]`` and parsed as an array of all-text records with strict options, so a
truncated line, a second object on the same line, single quotes or NaN give a
NULL or a longer array, i.e. ``malformed``.  Keys match column names
case-sensitively; missing keys and JSON null give NULL; extra keys are ignored.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions.time import epoch_millis_to_timestamp
from cadence.specs import TableSpec

# Characters trimmed from both ends of a line: space, tab, newline, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"
MALFORMED = "malformed"
BAD_VALUE = "bad_value"

_STRICT_JSON = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}
#: A decimal number, as JSON writes it or as text around it may: no type suffix, no hexadecimal.
NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

_INTEGRAL = {"int": "int", "bigint": "bigint", "timestamp_ntz": "bigint"}


def _convert(raw: Column, dtype: str) -> Column:
    """The typed value of one raw text value; NULL when absent, ``""`` or not convertible.

    Integers take a fast exact path (a plain integer string) and fall back to a
    decimal reading only for other spellings such as ``1.0`` or ``1e3``, which
    are accepted when whole.  The CASE branches are evaluated lazily.
    """
    if dtype == "string":
        return raw
    empty = raw.isNull() | (raw == F.lit(""))
    if dtype in _INTEGRAL:
        target = _INTEGRAL[dtype]
        fast = raw.try_cast(target)
        dec = F.when(raw.rlike(NUMBER), raw.try_cast("decimal(38,18)"))
        slow = F.when(dec.isNotNull() & ((dec % 1) == 0), dec.try_cast(target))
        typed = F.when(empty, F.lit(None).cast(target)).when(fast.isNotNull(), fast).otherwise(slow)
        return epoch_millis_to_timestamp(typed) if dtype == "timestamp_ntz" else typed
    if dtype == "double":
        num = F.when(raw.rlike(NUMBER), raw.try_cast("double"))
        finite = ~F.isnan(num) & (F.abs(num) < F.lit(float("inf")))
        return F.when(~empty & finite, num)
    raise ValueError(f"no JSON conversion for {dtype}")


def _is_one_value(text: Column) -> Column:
    """True if the text is a single JSON value with nothing behind it.

    Read as an array's content, ``{} ] [ {}`` would pass, since what follows the
    array's end is ignored; as the value of an object's only key it does not.
    """
    return F.from_json(F.concat(F.lit('{"r":'), text, F.lit("}")), "r string", _STRICT_JSON)["r"].isNotNull()


def parse_json_lines(
    lines: DataFrame,
    spec: TableSpec,
    line_col: str = "line",
    keep: tuple[str, ...] = ("source_file", "line_no"),
) -> DataFrame:
    """Typed rows of ``spec`` plus ``reason`` (NULL when accepted) for non-blank lines.

    Output columns: ``keep``, the original ``line``, ``reason``, then the spec's
    columns (NULL on rejected lines).  The work is layered so every value is
    parsed and converted once: JSON -> raw text per key -> typed value -> outcome.
    """
    trimmed = F.btrim(F.col(line_col), F.lit(WHITE_SPACE))
    keys = dict.fromkeys(c.key for c in spec.columns)  # several columns may take the same key
    record = T.ArrayType(T.StructType([T.StructField(key, T.StringType()) for key in keys]))
    parsed = lines.select(
        *keep,
        F.col(line_col).alias("line"),
        trimmed.alias("_trimmed"),
    ).where(F.col("_trimmed") != F.lit(""))
    parsed = parsed.select(
        *keep,
        "line",
        "_trimmed",
        F.from_json(F.concat(F.lit("["), F.col("_trimmed"), F.lit("]")), record, _STRICT_JSON).alias("_arr"),
    )
    one_object = (
        F.col("_arr").isNotNull()
        & (F.size("_arr") == 1)
        & F.col("_trimmed").startswith("{")
        & F.col("_trimmed").endswith("}")
        & _is_one_value(F.col("_trimmed"))
    )
    raw_names = [f"_raw{i}" for i in range(len(spec.columns))]
    raws = parsed.select(
        *keep,
        "line",
        one_object.alias("_ok"),
        *[F.col("_arr").getItem(0).getField(c.key).alias(r) for c, r in zip(spec.columns, raw_names)],
    )
    typed = raws.select(
        *keep,
        "line",
        "_ok",
        *raw_names,
        *[_convert(F.col(r), c.dtype).alias(c.name) for c, r in zip(spec.columns, raw_names)],
    )
    bad = [
        (F.col(r).isNotNull() & (F.col(r) != F.lit("")) & F.col(c.name).isNull())
        for c, r in zip(spec.columns, raw_names)
        if c.dtype != "string"
    ]
    any_bad = reduce(operator.or_, bad) if bad else F.lit(False)
    reason = F.when(~F.col("_ok"), F.lit(MALFORMED)).when(any_bad, F.lit(BAD_VALUE))
    judged = typed.select(*keep, "line", reason.alias("reason"), *spec.names)
    accepted = F.col("reason").isNull()
    return judged.select(
        *keep,
        "line",
        "reason",
        *[F.when(accepted, F.col(c.name)).cast(c.spark_type).alias(c.name) for c in spec.columns],
    )


def accepted_rows(parsed: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*keep, *spec.names)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(
        "source_file", F.col("line_no").cast("int").alias("line_no"), "reason", "line"
    )


def single_objects(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Lines that are exactly one JSON object, as ``obj`` (trimmed text), with ``keep``."""
    trimmed = F.btrim(F.col(line_col), F.lit(WHITE_SPACE))
    arr = F.from_json(F.concat(F.lit("["), trimmed, F.lit("]")), T.ArrayType(T.StringType()), _STRICT_JSON)
    return lines.select(*keep, trimmed.alias("obj"), arr.alias("_arr")).where(
        F.col("_arr").isNotNull()
        & (F.size("_arr") == 1)
        & F.col("obj").startswith("{")
        & F.col("obj").endswith("}")
        & _is_one_value(F.col("obj"))
    ).drop("_arr")


def infer_json_schema(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(field, inferred_type, non_null, present) over the top-level keys of JSON-object lines.

    Each object is read twice inside the JVM: as ``map<string, variant>`` for the
    JSON type of every value, and as ``map<string, string>`` for the number text,
    which tells ``1`` (integer) from ``1.0`` (not an integer).  The per-key
    outcome is one aggregation: 'bigint' when every value is an integer within
    64 bits, 'double' when all are numbers and some are not integers, 'boolean'
    when all are booleans, else 'string' (all strings, mixed, or all null).
    """
    objs = single_objects(lines, line_col)
    pairs = objs.select(
        F.from_json("obj", "map<string,string>", _STRICT_JSON).alias("_txt"),
        F.explode(F.from_json("obj", "map<string,variant>", _STRICT_JSON)).alias("field", "_v"),
    )
    kind_name = F.expr("schema_of_variant(_v)")
    text = F.element_at("_txt", F.col("field"))
    integral_type = kind_name.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL\(\d+,0\))$")
    integer_text = text.rlike(r"^-?[0-9]+$")
    kind = (
        F.when(kind_name == "VOID", F.lit("null"))
        .when(kind_name == "BOOLEAN", F.lit("boolean"))
        .when(kind_name == "STRING", F.lit("string"))
        .when(integral_type & integer_text & text.try_cast("bigint").isNotNull(), F.lit("int64"))
        .when(integral_type & integer_text, F.lit("bigint_overflow"))
        .when(kind_name.rlike(r"^(DECIMAL|DOUBLE|FLOAT|BIGINT|INT)"), F.lit("fraction"))
        .otherwise(F.lit("other"))
    )
    typed = pairs.select("field", kind.alias("kind"))
    nn = F.col("kind") != "null"
    stats = typed.groupBy("field").agg(
        F.count(F.lit(1)).alias("present"),
        F.count_if(nn).alias("non_null"),
        F.count_if(F.col("kind") == "int64").alias("_int"),
        F.count_if(F.col("kind").isin("int64", "bigint_overflow", "fraction")).alias("_num"),
        F.count_if(F.col("kind") == "fraction").alias("_frac"),
        F.count_if(F.col("kind") == "boolean").alias("_bool"),
    )
    inferred = (
        F.when(F.col("non_null") == 0, F.lit("string"))
        .when(F.col("_int") == F.col("non_null"), F.lit("bigint"))
        .when((F.col("_num") == F.col("non_null")) & (F.col("_frac") > 0), F.lit("double"))
        .when(F.col("_bool") == F.col("non_null"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    return stats.select("field", inferred.alias("inferred_type"), "non_null", "present")
