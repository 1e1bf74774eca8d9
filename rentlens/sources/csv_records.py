"""Parse the records (link, record_no, record) of downloaded CSV files into typed tables.

Headers vary between files, which Spark's CSV reader does not support. Each header is instead
parsed into the positions of the declared columns, and these are joined to the file's records.
No file has to be collected into a single partition, regardless of its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    expr,
    isnotnull,
    lit,
    ltrim,
    size,
    transform,
    when,
)

from rentlens.functions.csv_fields import field_sql, null_if_missing, split_fields
from rentlens.functions.links import link_file_type, link_place
from rentlens.functions.parsing import parse_integer, parse_number
from rentlens.operators.columns import string_array_literal, with_codegen_barrier
from rentlens.operators.joins import lookup_join
from rentlens.schemas import (
    CALENDAR_FIELDS,
    CSV_RECORDS,
    LISTING_FIELDS,
    Columns,
    require_columns,
)
from rentlens.scratch import materialize
from rentlens.sources.parsed import Parsed

FILE_FIELDS = {"listings": LISTING_FIELDS, "calendar": CALENDAR_FIELDS}
REJECTED_RECORDS: Columns = {"city": "string", **CSV_RECORDS, "problem": "string"}

_PARSERS = {"bigint": parse_integer, "double": parse_number, "string": null_if_missing}
_BYTE_ORDER_MARK = "\ufeff"


def parse_files(
    records: DataFrame,
    file_type: str,
    strict: bool = False,
    headers: DataFrame | None = None,
) -> Parsed:
    """Parse all 'listings' or all 'calendar' files, mapping fields to the schema by header name.

    Extra columns are ignored; missing columns and missing trailing fields are null. A record
    is rejected if it has no readable header, an unclosed quote, more fields than its header, or
    an id that is not a 64-bit integer. With ``strict``, a rejected record raises InputError.
    Pass ``headers`` to avoid scanning the records for them.
    """
    require_columns(records, CSV_RECORDS, "csv records")
    columns = FILE_FIELDS[file_type]
    key = next(iter(columns))
    link = F.col("link")
    fields = F.col("bare")
    header_width = F.col("width")
    candidates = records.filter(link.contains(f"{file_type}.csv"))
    is_matching_file = (link_file_type(link) == file_type) & link_place(
        link, "city"
    ).isNotNull()

    headers = candidates.filter("record_no = 0") if headers is None else headers
    layouts = _parse_header_layouts(headers.filter(is_matching_file), columns)
    data_rows = lookup_join(
        candidates.filter("record_no != 0"), layouts, ["link"], ["record_no"], "left"
    )
    split_df = with_codegen_barrier(
        data_rows.filter(
            when(header_width.isNotNull(), True).otherwise(is_matching_file)
        ),
        **split_fields(F.col("record")),
    )
    raw_values = {
        name: expr(field_sql(f"positions[{i}]")) for i, name in enumerate(columns)
    }
    # The id parser references its input many times, so extract the raw id into a column first.
    keyed_df, raw_values[key] = with_codegen_barrier(
        split_df, **{key: raw_values[key]}
    ), F.col(key)
    typed_values = {
        name: _PARSERS[dtype](raw_values[name]) for name, dtype in columns.items()
    }
    rejection_reason = (
        when(header_width.isNull(), "no readable header")
        .when(fields.isNull(), "unclosed quote")
        .when(size(fields) > header_width, "too many fields")
        .when(F.col(key).isNull(), f"unreadable {key}")
    )
    keyed_df = with_codegen_barrier(keyed_df, **{key: typed_values.pop(key)})
    rows = with_codegen_barrier(keyed_df, problem=rejection_reason).select(
        "link",
        coalesce("city", link_place(link, "city")).alias("city"),
        key,
        *[value.alias(name) for name, value in typed_values.items()],
        "problem",
        *[
            when(isnotnull("problem"), F.col(col)).alias(col)
            for col in ("record_no", "record")
        ],
    )
    parsed = Parsed(rows, ("link", "city", *columns), tuple(REJECTED_RECORDS))
    if strict:
        parsed.raise_if_rejected()
    return parsed


def _parse_header_layouts(headers: DataFrame, columns: Columns) -> DataFrame:
    """Return each file's city, column count and the positions of ``columns`` (-1 if absent)."""
    names = F.col("names")
    positions = transform(
        string_array_literal(columns), lambda name: array_position(names, name) - 1
    )
    layouts = (
        headers.withColumns(split_fields(ltrim("record", lit(_BYTE_ORDER_MARK))))
        .filter("bare IS NOT NULL")
        .withColumn("names", expr(f"transform(bare, (part, i) -> {field_sql('i')})"))
        .select(
            "link",
            link_place(F.col("link"), "city").alias("city"),
            size(names).alias("width"),
            positions.cast("array<int>").alias("positions"),
        )
    )
    return materialize(layouts, "layouts")
