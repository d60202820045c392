"""Headed CSV sales files: read, clean headers, type, resolve roles, derive features.

``load_sales`` is the whole ingestion of one file (or folder of files):

1. read every field as text with RFC 4180 quoting (doubled quotes) and
   without trimming values;
2. strip spaces around headers (``standardize_columns``);
3. turn the missing-value tokens into NULL;
4. resolve column roles from the headers;
5. type each column from counts of the values that do not parse: integer if every
   value is an integer, double if every value is a number, text otherwise; the
   purchase time becomes a timestamp if every value is a time;
6. derive the features the roles allow (timestamps, calendar fields, revenue, age bands).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_lens.functions.text import number, whole_number
from retail_lens.functions.timestamps import parse_wall_clock
from retail_lens.operators.features import engineer_features
from retail_lens.sources.roles import resolve_roles

#: Text read as a missing value (the common spreadsheet and dataframe defaults).
NA_TOKENS = ["", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None", "NaN", "nan",
             "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"]

READ_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "inferSchema": "false", "encoding": "UTF-8",
                "nullValue": "\u0000never\u0000", "emptyValue": "", "multiLine": "true"}


#: Rows that are looked at before all others to find columns of text.
FIRST_ROWS = 1000


def read_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every field as text, values exactly as written.

    Quoted fields may hold line breaks, so a file is read by one task; extracts of many files are read in parallel.
    """
    return spark.read.options(**READ_OPTIONS).csv(path)


def standardize_columns(df: DataFrame) -> DataFrame:
    """Strip spaces around header names (case is kept)."""
    return df.toDF(*[c.strip() for c in df.columns])


def null_tokens(df: DataFrame, tokens: list[str] = NA_TOKENS) -> DataFrame:
    return df.select(*[F.when(~F.col(f"`{c}`").isin(tokens), F.col(f"`{c}`")).alias(c) for c in df.columns])


def infer_types(df: DataFrame, timestamp: str | None = None) -> DataFrame:
    """Cast text columns to bigint or double when every non-NULL value parses as one.

    The column ``timestamp`` is cast to a timestamp instead if every value parses as a time.

    Values that do not parse are counted per column; the choice is made on the driver from those counts.
    One such value settles that a type does not fit, so the pass over all rows leaves out the types, and the
    columns, for which there is one among the first rows.
    """
    def unparsed(rows: DataFrame, parsers: dict[str, list]) -> dict[str, list[int]]:
        """Of each column, the number of values, and after each of its parsers how many are still not parsed."""
        def counts(c: str) -> Column:
            v = F.col(f"`{c}`")
            left = [v.isNotNull()]
            for parse in parsers[c]:
                left.append(left[-1] & parse(v).isNull())
            return F.array(*[F.count_if(x) for x in left])
        row = rows.agg(*[counts(c).alias(str(i)) for i, c in enumerate(parsers)]).first() if parsers else ()
        return dict(zip(parsers, row))

    parsers = {c: [parse_wall_clock] if c == timestamp else [whole_number, number] for c in df.columns}
    first = unparsed(df.limit(FIRST_ROWS), parsers)
    parsers = {c: [parse for parse, left in zip(parsers[c], first[c][1:]) if left == 0] for c in df.columns}
    counts = unparsed(df, {c: p for c, p in parsers.items() if p})
    cols = []
    for c in df.columns:
        v = F.col(f"`{c}`")
        values, *left = counts.get(c, [0])
        if values and 0 in left:
            v = parsers[c][left.index(0)](v)
        cols.append(v.alias(c))
    return df.select(*cols)


def conform_schema(df: DataFrame, roles: dict[str, str | None], others: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """The columns that play a role, renamed to the role, and then the ``others`` under their own names.

    A role that no column plays is left out.
    """
    return df.select(*[F.col(f"`{col}`").alias(role) for role, col in roles.items() if col],
                     *[F.col(f"`{c}`") for c in others])


def load_sales(spark: SparkSession, path: str, overrides: dict[str, str | None] | None = None,
               strict: bool = True, missing: list[str] = NA_TOKENS) -> tuple[DataFrame, dict[str, str | None]]:
    """Read a headed sales CSV into typed lines with derived features and their role map.

    Fields that are exactly one of the ``missing`` texts become NULL.
    """
    df = null_tokens(standardize_columns(read_text_csv(spark, path)), missing)
    roles = resolve_roles(df.columns, overrides)
    df = infer_types(df, roles["order_datetime"] if strict else None)  # so that the strict check needs no pass of its own
    return engineer_features(df, roles, strict=strict)
