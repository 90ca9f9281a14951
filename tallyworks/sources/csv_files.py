"""Read and write standard CSV: a header row, optional quoting, quotes escaped by doubling and no trimming."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    isnull,
    lit,
    map_filter,
    map_from_entries,
    struct,
    when,
)
from pyspark.sql.types import StructType

from tallyworks.functions.parsing import DECIMAL, INTEGER, parse_sql
from tallyworks.functions.sqltext import ident, literal
from tallyworks.operators.reshape import expand_rows

# With a Unicode noncharacter as nullValue, unquoted empty fields are read as null and "" as an empty string.
READ_OPTIONS = {"header": True, "multiLine": True, "escape": '"', "nullValue": "\uffff"}
WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new CSV directory. Values round-trip exactly through ``read_csv``."""
    df.write.options(**WRITE_OPTIONS).csv(path)


def read_csv(
    spark: SparkSession, path: str | Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read CSV files whose header matches ``schema``, failing fast on malformed records."""
    return spark.read.options(**READ_OPTIONS).csv(
        path, schema, enforceSchema=False, mode="FAILFAST"
    )


def read_csv_by_name(
    spark: SparkSession, path: str, dtypes: Mapping[str, str]
) -> DataFrame:
    """Read CSV files with columns in any order, casting those listed in ``dtypes``.

    Other columns remain strings, and a missing column raises an error. Values that fail to cast become null
    and are recorded in an added ``unreadable`` map of column name to raw value.
    """
    raw_df = spark.read.options(**READ_OPTIONS).csv(path, enforceSchema=False)
    casts = {
        name: expr(f"try_cast({ident(name)} AS {dtype})")
        for name, dtype in dtypes.items()
    }
    failures = [
        struct(lit(name), when(isnull(value), col(ident(name))))
        for name, value in casts.items()
    ]
    invalid_values = map_filter(
        map_from_entries(array(*failures)), lambda _, value: value != ""
    )
    return raw_df.withColumns({**casts, "unreadable": invalid_values})


def cast_records(
    df: DataFrame, dtypes: Mapping[str, str], null_tokens: Collection[str]
) -> DataFrame:
    """Cast the string columns listed in ``dtypes`` and flag records that fail to parse.

    Adds two columns, both null for valid records: ``bad_fields`` lists the fields that failed
    to parse, and ``raw_record`` holds the original string fields as JSON.
    """
    tokens = ", ".join(map(literal, null_tokens))
    casts = [
        f"if({ident(name)} IN ({tokens}), NULL, {parse_sql(ident(name), dtype)})"
        for name, dtype in dtypes.items()
    ]
    failures = [
        f"if({ident(name)} NOT IN ({tokens}) AND _typed_{i} IS NULL, {literal(name)}, NULL)"
        for i, name in enumerate(dtypes)
        if dtypes[name] != "string"
    ]
    # Emit the values from a generator so Spark does not re-evaluate the casts in each downstream filter.
    typed_df = expand_rows(
        df, [{f"_typed_{i}": sql for i, sql in enumerate(casts)}], df.columns
    )
    projections = {
        name: f"_typed_{i} AS {ident(name)}" for i, name in enumerate(dtypes)
    }
    return typed_df.selectExpr(
        *[projections.get(name, ident(name)) for name in df.columns],
        f"nullif(concat_ws({', '.join([literal(','), *failures])}), '') AS bad_fields",
        f"if(bad_fields IS NULL, NULL, to_json(struct({', '.join(map(ident, dtypes))}))) AS raw_record",
    )


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer the type of each string column from all of its values in a single pass.

    Returns one row per column: ``position``, ``column_name``, ``inferred_type`` (integer, double or string),
    ``n_rows``, ``n_null`` and ``storage_type``, the Spark type that can store every value.
    """
    profiles = []
    for position, name in enumerate(columns, start=1):
        col_sql = ident(name)
        is_integer, is_decimal = (
            f"bool_and({col_sql} RLIKE {literal(pattern)})"
            for pattern in (INTEGER, DECIMAL)
        )
        profiles.append(f"""named_struct(
            'position', {position},
            'column_name', {literal(name)},
            'inferred_type', CASE WHEN {is_integer} THEN 'integer' WHEN {is_decimal} THEN 'double' ELSE 'string' END,
            'n_rows', count(*),
            'n_null', count(*) - count({col_sql}),
            'storage_type', CASE WHEN {is_integer} AND {_all_castable_sql(col_sql, "bigint")} THEN 'bigint'
                                 WHEN {is_integer} AND {_all_castable_sql(col_sql, "decimal(38,0)")} THEN 'decimal(38,0)'
                                 WHEN {is_decimal} THEN 'double' ELSE 'string' END)""")
    return df.selectExpr(f"array({', '.join(profiles)}) AS profiles").select(
        inline("profiles")
    )


def _all_castable_sql(col_sql: str, dtype: str) -> str:
    return f"count(if({col_sql} RLIKE {literal(INTEGER)}, try_cast({col_sql} AS {dtype}), NULL)) = count({col_sql})"
