"""Parsing, validation and per-file auditing of scraped order books in JSON Lines format."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    from_json,
    get,
    get_json_object,
    lit,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from marketlake.functions.values import holds, strip
from marketlake.operators.books import join_books_markets
from marketlake.operators.rejects import REJECT_REASON_COLUMN, first_failed_check
from marketlake.operators.relational import with_columns_evaluated_once, skew_aware_join
from marketlake.schemas import SNAPSHOT, TEXT_LEVELS

# Maps each raw book column to its JSON key in a scraped book.
_TEXT_KEYS = {"market": "market", "asset_id": "asset_id", "ts_ms": "timestamp"}
_SIDES = ("bids", "asks")

_LINE_WRAPPER_SCHEMA = f"""
    line array<struct<
        seal: bigint, market: string, asset_id: string, timestamp: string,
        bids: {TEXT_LEVELS}, asks: {TEXT_LEVELS}
    >>,
    misfit string
"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}

OK = "ok"
BLANK = "blank"

# A single line with one of these statuses means the file is not a book scrape, so the whole file
# is rejected.
FATAL_STATUSES = ("unreadable", "not_object")


def parse_book_json(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, replacing it with the raw book columns and ``line_fault``.

    ``line_fault`` is ``unreadable`` (null text), ``blank``, ``bad_json`` (not exactly one strict
    JSON value), ``not_object``, or null. JSON numbers are read as strings; values of the wrong
    type become null.

    Spark's JSON readers ignore anything after the first value, so two concatenated lines would
    be accepted. To detect this, the line is wrapped in an array between two sentinels (``seal``)
    that contain its hash. It is a single value if the sentinels parse as the first and third
    elements.

    Well-formed lines are parsed once. Only the remaining lines are parsed again as a variant,
    which is slower but distinguishes JSON types.
    """
    text = col("_text")
    line_hash = xxhash64("_text")
    wrapped_json = concat(
        lit('{"line":[{"seal":'),
        line_hash,
        lit("},"),
        text,
        lit(',{"seal":'),
        line_hash,
        lit("}]}"),
    )

    elements = col("_typed.line")
    book = get(elements, 1)
    # from_json coerces objects, arrays and booleans to strings where the schema expects a string.
    key_values = concat_ws("\n", *[book[key] for key in _TEXT_KEYS.values()])
    is_well_formed = holds(
        col("_typed.misfit").isNull()
        & (get(elements, 0)["seal"] == line_hash)
        & (get(elements, 2)["seal"] == line_hash)
        & ~key_values.rlike(r"(?m)^(?:[\[{]|true$|false$)")
    )

    staged = with_columns_evaluated_once(lines, _text=strip(col("line_text")))
    staged = with_columns_evaluated_once(
        staged,
        _typed=from_json(wrapped_json, _LINE_WRAPPER_SCHEMA, _STRICT_JSON_OPTIONS),
    )
    staged = with_columns_evaluated_once(staged, _regular=is_well_formed)
    staged = with_columns_evaluated_once(
        staged, _variant=when(~col("_regular"), try_parse_json(wrapped_json))
    )

    def get_field(key: str, fallback: Column) -> Column:
        return when(col("_regular"), book[key]).when(
            col("line_fault").isNull(), fallback
        )

    parse_error = first_failed_check(
        unreadable=text.isNotNull(),
        blank=text != "",
        bad_json=col("_regular")
        | (
            (_get_variant_field("[0].seal", "bigint") == line_hash)
            & (_get_variant_field("[2].seal", "bigint") == line_hash)
        ),
        not_object=text.startswith("{"),
    )
    return staged.withColumn("line_fault", parse_error).select(
        *[name for name in lines.columns if name != "line_text"],
        *[
            get_field(key, _get_scalar_text(key)).alias(name)
            for name, key in _TEXT_KEYS.items()
        ],
        *[
            get_field(side, _get_variant_field(f"[1].{side}", TEXT_LEVELS)).alias(side)
            for side in _SIDES
        ],
        "line_fault",
    )


def _get_variant_field(path: str, data_type: str) -> Column:
    return try_variant_get("_variant", f"$.line{path}", data_type)


def _get_scalar_text(key: str) -> Column:
    """Extract a JSON string or number as a string.

    Numbers are read from the original line because a variant loses digits.
    """
    data_type = schema_of_variant(_get_variant_field(f"[1].{key}", "variant"))
    return when(data_type == "STRING", _get_variant_field(f"[1].{key}", "string")).when(
        data_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"),
        get_json_object("_text", f"$.{key}"),
    )


def validate_lines(lines: DataFrame, latest_markets: DataFrame) -> DataFrame:
    """Return each line's validation status (``verdict``) and snapshot columns.

    The snapshot columns are only meaningful where the status is ``ok``.
    """
    validated = join_books_markets(parse_book_json(lines), latest_markets)
    status = coalesce("line_fault", REJECT_REASON_COLUMN, lit(OK))
    return validated.select("file_name", "line_id", status.alias("verdict"), *SNAPSHOT)


def audit_files(validated_lines: DataFrame) -> DataFrame:
    """Compute ``failed``, ``rows_kept`` and ``lines_skipped`` for each file.

    Both counts are 0 for a failed file.
    """
    status = col("verdict")
    failed = bool_or(status.isin(*FATAL_STATUSES))
    return validated_lines.groupBy("file_name").agg(
        failed.alias("failed"),
        when(failed, 0).otherwise(count_if(status == OK)).alias("rows_kept"),
        when(failed, 0)
        .otherwise(count_if(~status.isin(OK, BLANK)))
        .alias("lines_skipped"),
    )


def flag_failed_files(validated_lines: DataFrame) -> DataFrame:
    """Add ``file_failed``, which is true for all lines of a file containing a fatal status."""
    failed_files = (
        validated_lines.filter(col("verdict").isin(*FATAL_STATUSES))
        .select("file_name", lit(True).alias("file_failed"))
        .distinct()
    )
    return skew_aware_join(validated_lines, failed_files, ["file_name"]).fillna(
        {"file_failed": False}
    )


def filter_loadable_snapshots(
    validated_lines: DataFrame, file_audit: DataFrame
) -> DataFrame:
    """Return valid snapshots, with file name and line ID, from files passing :func:`audit_files`."""
    return (
        validated_lines.filter(col("verdict") == OK)
        .join(file_audit.filter("failed"), "file_name", "left_anti")
        .select("file_name", "line_id", *SNAPSHOT)
    )


def book_import_audit(file_audit: DataFrame) -> DataFrame:
    """Convert the output of :func:`audit_files` to per-file counts and append a ``total`` row."""
    counts = {
        "files_done": lit(1),
        "files_failed": col("failed"),
        "rows_kept": col("rows_kept"),
        "lines_skipped": col("lines_skipped"),
    }
    per_file = file_audit.select(
        "file_name",
        *[value.cast("bigint").alias(name) for name, value in counts.items()],
    )
    total = per_file.agg(
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in counts]
    )
    return per_file.unionByName(total.withColumn("file_name", lit("total")))
