"""Report the line, column and value of each validation error that causes a load to be rejected."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laneledger.functions.csv_fields import field_text, split_fields
from laneledger.operators.landing import parse_file, find_unknown_file_lines
from laneledger.operators.tables import union_all
from laneledger.sources.schema import LANDING_LINES, ORDERS, STAR_SCHEMA, Field, Table
from laneledger.sources.scratch import materialize, materialize_all

_LINE_POSITION_COLUMNS = ("line_no", "line_id")


def find_load_errors(
    lines: DataFrame,
    tables: Sequence[Table],
    existing_dfs: Mapping[str, DataFrame],
    fractions: bool = False,
) -> DataFrame:
    """Return one row per error in each drop, with ``column_name``, ``reason`` and ``field_text``.

    MALFORMED applies to a whole line; MISSING, BAD_VALUE and TOO_LONG apply to individual fields.
    Lines that pass those checks are tested for DUPLICATE_KEY (an earlier line has the same key) and
    UNKNOWN_REFERENCE (a foreign key has no match in its parent, either one of ``tables`` in the
    same drop or one of ``existing_dfs``). Orders are deduplicated first, so only the first line of
    the retained version has its foreign keys checked.
    """
    parsed_dfs = materialize_all(
        {table.name: parse_file(lines, table, fractions) for table in tables}
    )
    valid_dfs = {name: df.filter(F.isnull("reason")) for name, df in parsed_dfs.items()}
    errors = [
        _to_error_rows(
            find_unknown_file_lines(lines, tables), None, F.col("reason"), F.lit(None)
        )
    ]
    for table in tables:
        errors.append(_find_parse_errors(parsed_dfs[table.name], table))
        df = valid_dfs[table.name]
        if table is ORDERS:
            df = _deduplicate_orders(df)
        else:
            errors.append(_find_duplicate_key_errors(df, table.key))
        for field in table.fields:
            if field.parent:
                errors.append(
                    _find_foreign_key_errors(
                        df, field, {**existing_dfs, **valid_dfs}[field.parent]
                    )
                )
    return union_all(errors)


def _find_parse_errors(parsed_df: DataFrame, table: Table) -> DataFrame:
    def validate_field(index: int, field: Field) -> Column:
        text = field_text("fields", index)
        reason = (
            F.when(F.isnull(text), "MISSING" if field.required else None)
            .when(F.isnull(field.name), "BAD_VALUE")
            .when(F.length(text) > F.lit(field.max_length), "TOO_LONG")
        )
        return F.struct(
            F.lit(field.name).alias("name"), reason.alias("why"), text.alias("text")
        )

    is_malformed = F.col("reason") == "MALFORMED"
    field_results = F.inline(
        F.array(*(validate_field(*item) for item in enumerate(table.fields)))
    )
    split_df = parsed_df.filter(~is_malformed).withColumn(
        "fields", split_fields(F.col("line_text"))
    )
    field_errors = split_df.select("*", field_results).dropna(subset="why")
    return _to_error_rows(
        parsed_df.filter(is_malformed), None, F.col("reason"), F.lit(None)
    ).unionByName(
        _to_error_rows(field_errors, F.col("name"), F.col("why"), F.col("text"))
    )


def _deduplicate_orders(orders: DataFrame) -> DataFrame:
    first_row = F.min(
        F.struct(*ORDERS.columns[1:], *_LINE_POSITION_COLUMNS, "file_name", "line_text")
    ).alias("first")
    return (
        orders.groupBy("drop_id", "order_id")
        .agg(first_row)
        .select("drop_id", "first.*")
    )


def _find_duplicate_key_errors(df: DataFrame, key: str) -> DataFrame:
    position = F.struct(*_LINE_POSITION_COLUMNS)
    key_stats = df.groupBy("drop_id", key).agg(
        F.min(position).alias("first"), F.count("*").alias("n")
    )
    # Materialize first so that adaptive query execution can split a skewed key in the join.
    duplicates = df.join(materialize(key_stats.filter("n > 1")), ["drop_id", key])
    return _to_error_rows(
        duplicates.filter(position > F.col("first")), key, "DUPLICATE_KEY", F.col(key)
    )


def _find_foreign_key_errors(
    df: DataFrame, field: Field, parent_df: DataFrame
) -> DataFrame:
    scope = ["drop_id"] if "drop_id" in parent_df.columns else []
    parent_keys = parent_df.select(
        *scope, F.col(STAR_SCHEMA[field.parent].key).alias(field.name)
    )
    unmatched_df = df.dropna(subset=field.name).join(
        parent_keys, [*scope, field.name], "left_anti"
    )
    return _to_error_rows(
        unmatched_df, field.name, "UNKNOWN_REFERENCE", F.col(field.name)
    )


def _to_error_rows(
    df: DataFrame,
    column_name: Column | str | None,
    reason: Column | str,
    field_text: Column,
) -> DataFrame:
    return df.select(
        *LANDING_LINES.columns[:-1],
        F.lit(column_name).cast("string").alias("column_name"),
        F.lit(reason).alias("reason"),
        field_text.cast("string").alias("field_text"),
        "line_text",
    )
