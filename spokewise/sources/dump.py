"""Read rows out of SQL dump text (multi-row ``INSERT`` statements) as typed tables.

The dump arrives as a table of text lines (``file_name, line_no, line``),
one ``INSERT INTO `table` VALUES (...),(...);`` statement per line.  Parsing
is two passes of regular-expression extraction inside Spark: value tuples
out of a statement, then fields out of a tuple, both quote-aware (a quoted
value may hold ``),(``, commas, parentheses and backslash escapes).  Each
line is parsed by whichever task holds it, so the work spreads across lines
and files; no text passes through the driver.

Quoted ``'NULL'`` stays the text ``NULL`` (cleaning decides what it means);
a bare ``NULL`` is a null.  Numbers are cast from their text, so decimals
are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from spokewise.schemas import RAW_SCHEMAS

# A statement that inserts rows, and the table it names.
INSERT_PATTERN = r"^INSERT INTO `([^`]+)` VALUES "
# One value tuple: parentheses around quoted strings (with escapes) or plain characters.
TUPLE_PATTERN = r"\((?:'(?:[^'\\]|\\.)*+'|[^'()])*+\)"
# One field of a tuple's inside, up to the next comma or the end: a quoted string, blanks around it
# allowed, or a bare token.
FIELD_PATTERN = r"(?:^|,)\s*+('(?:[^'\\]|\\.)*+'|[^,']*+)\s*+(?=,|$)"
# A backslash escape: the escaped character stands for itself (\' \" \\).
ESCAPE_PATTERN = r"(?s)\\(.)"


def insert_tuples(lines: DataFrame, table: str | None = None) -> DataFrame:
    """One row per value tuple: ``table_name, fields`` (field texts, still quoted)."""
    stmt = lines.where(F.col("line").rlike(INSERT_PATTERN))
    if table is not None:
        stmt = stmt.where(F.col("line").startswith(f"INSERT INTO `{table}` VALUES "))
    rest = F.regexp_replace(F.regexp_replace("line", INSERT_PATTERN, ""), TUPLE_PATTERN, "")
    whole = F.when(rest.rlike(r"^[\s,]*;?\s*$"), F.col("line")).otherwise(
        F.raise_error(F.concat(F.lit("text between or after value tuples: "), F.substring(rest, 1, 80)))
    )
    tuples = stmt.withColumn("line", whole).select(
        F.regexp_extract("line", INSERT_PATTERN, 1).alias("table_name"),
        F.explode(F.regexp_extract_all("line", F.lit(TUPLE_PATTERN), 0)).alias("tuple"),
    )
    inner = F.expr("substring(tuple, 2, length(tuple) - 2)")
    left = F.regexp_replace(inner, FIELD_PATTERN, "")
    checked = F.when(left == "", inner).otherwise(F.raise_error(F.concat(F.lit("unreadable fields: "), F.substring(left, 1, 80))))
    fields = F.regexp_extract_all(checked, F.lit(FIELD_PATTERN), 1)
    return tuples.select("table_name", F.transform(fields, lambda x: F.when(x.startswith("'"), x).otherwise(F.trim(x))).alias("fields"))


def field_value(field: Column, dtype) -> Column:
    """Type one field text: bare NULL is null, quoted text is unescaped, numbers are cast."""
    quoted = field.startswith("'")
    unquoted = F.regexp_replace(F.substr(field, F.lit(2)), r"'$", "")
    unescaped = F.regexp_replace(unquoted, ESCAPE_PATTERN, "$1")
    if isinstance(dtype, StringType):
        return F.when(quoted, unescaped).when(field == "NULL", F.lit(None)).otherwise(field)
    return F.when(quoted, unescaped.cast(dtype)).when(field == "NULL", F.lit(None).cast(dtype)).otherwise(
        field.cast(dtype)
    )


def typed_rows(tuples: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Type tuples of one table by position under its raw schema; a wrong field count fails."""
    n = len(schema.fields)
    fields = F.col("fields")
    checked = F.when(F.size(fields) == n, fields).otherwise(
        F.raise_error(F.format_string(f"{table}: a tuple has %d fields, expected {n}", F.size(fields)))
    )
    return tuples.select(checked.alias("fields")).select(
        *[field_value(F.col("fields")[i], f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    )


def ingest_dump_table(lines: DataFrame, table: str) -> DataFrame:
    """Rows of one table from dump text, typed by the table's raw schema."""
    return typed_rows(insert_tuples(lines, table), RAW_SCHEMAS[table], table)


def dumped_tables(lines: DataFrame) -> list[str]:
    """Names of the tables that INSERT statements in the dump fill (a short list)."""
    names = (
        lines.where(F.col("line").rlike(INSERT_PATTERN))
        .select(F.regexp_extract("line", INSERT_PATTERN, 1).alias("t"))
        .distinct()
        .collect()
    )
    return sorted(r["t"] for r in names)
