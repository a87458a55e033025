"""Parse and validate ad-spend CSV exports whose schemas vary by file.

Spark's CSV reader applies one positional schema to every file in a read and cannot number records.
Instead, each upload is split with regular expressions and mapped by its own header, entirely on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from seatledger.functions.sql import first_matching_label, is_in, literal
from seatledger.functions.text import extract_or_null, matches
from seatledger.operators.csv_records import (
    unquote_cell,
    split_cells,
    split_records_chunked,
    split_records,
)
from seatledger.operators.ranking import first_per_key, prepend_hash_key
from seatledger.operators.relational import aggregate, join_skewed, union_by_name
from seatledger.runtime import materialize

PLATFORMS = ("meta", "pinterest")
UPLOAD_KEYS = ("file_path", "file_version")

# Lowercased header names that the ad platforms use for each field.
HEADER_ALIASES = {
    "report_date": ("date", "day", "reporting starts"),
    "campaign_name": ("campaign", "campaign name", "campaign_name"),
    "spend": ("spend", "spend (usd)", "amount spent", "amount spent (usd)"),
    "impressions": ("impressions",),
    "clicks": ("clicks", "link clicks", "pin clicks", "clicks (all)"),
}
_VALIDATED_COLUMNS = ("report_date", "spend", "impressions", "clicks")

# Uploads larger than this many bytes are split into records in parallel, in chunks of about this many characters.
CHUNK_SIZE = 4 << 20

_CONTENT_WITHOUT_BOM = "replace(content, '\N{BYTE ORDER MARK}', '')"
_YEAR_FIRST_DATE_PATTERN = r"^(?!0000)\d{4}([-/])\d\d?\1\d\d?\z"
_MONTH_FIRST_DATE_PATTERN = r"^(\d\d?)/(\d\d?)/(\d{4})\z"
_US_NUMBER_PATTERN = r"^-?(\d{1,3}(,\d{3})+|\d*)(\.\d+)?\z"


def get_csv_uploads(spend_files: DataFrame) -> DataFrame:
    """Return each distinct version of the ``.csv`` files in the platform folders, with a ``platform`` column."""
    return _filter_platform_files(spend_files).dropDuplicates(list(UPLOAD_KEYS))


def read_records(spend_files: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Parse uploads into one row per record, numbered from 1, with typed fields and raw ``<field>_cell`` values.

    Each upload also emits record 0 for its header, so files without data rows still get a validation result.
    """
    is_large = f"octet_length(content) > {chunk_size} AND {matches('content', '[^\r\n\N{BYTE ORDER MARK}]')}"
    records = _parse_small_files(
        get_csv_uploads(spend_files.filter(f"({is_large}) IS NOT TRUE"))
    )
    if not (
        large_files := _filter_platform_files(spend_files.filter(is_large))
    ).isEmpty():
        records = union_by_name(records, _parse_large_files(large_files, chunk_size))
    # The explode blocks predicate pushdown, which would otherwise move record parsing ahead of the shuffle.
    cells_expr = (
        f"explode(array(IF(record_no > 0, {split_cells('record')}, NULL))) AS cells"
    )
    cells = records.selectExpr("*", cells_expr).selectExpr(
        *UPLOAD_KEYS,
        "CAST(record_no AS BIGINT) AS record_no",
        "platform",
        "has_all_columns",
        *(
            f"coalesce({unquote_cell(f'get(cells, {field}_at)')}, '') AS {field}_cell"
            for field in HEADER_ALIASES
        ),
    )
    # Use a separate projection so each regex runs once per cell, not once per branch that references it.
    cleanup_exprs = {
        f"bare_{field}": _clean_number(f"{field}_cell")
        for field in ("spend", "impressions", "clicks")
    }
    cleanup_exprs["year_first"] = (
        f"regexp_replace(report_date_cell, {literal(_MONTH_FIRST_DATE_PATTERN)}, '$3/$1/$2')"
    )
    return cells.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in cleanup_exprs.items())
    ).selectExpr(
        f"* EXCEPT ({', '.join(cleanup_exprs)})",
        f"{_parse_date('year_first')} AS report_date",
        "nullif(campaign_name_cell, '') AS campaign_name",
        f"try_cast({_normalize_us_number('bare_spend')} AS DOUBLE) AS spend",
        f"{_truncate_to_bigint(_normalize_us_number('bare_impressions'))} AS impressions",
        f"{_truncate_to_bigint(_normalize_us_number('bare_clicks'))} AS clicks",
    )


def filter_campaign_rows(records: DataFrame) -> DataFrame:
    """Keep records with a campaign name, which drops the exports' summary rows."""
    return records.filter("campaign_name IS NOT NULL").select(
        *UPLOAD_KEYS, "record_no", "platform", *HEADER_ALIASES
    )


def file_verdicts(records: DataFrame) -> DataFrame:
    """Return each upload's validation ``status``, with its first error if rejected or its row counts if accepted.

    A single error rejects the whole file, because a partial load would silently undercount spend.
    """
    error_cases = " ".join(
        f"WHEN {name} IS NULL THEN struct(record_no, '{name}' AS field, {name}_cell AS cell)"
        for name in _VALIDATED_COLUMNS
    )
    key_stats = aggregate(
        records,
        [*UPLOAD_KEYS, "has_all_columns", "report_date", "campaign_name"],
        "count_if(record_no > 0) AS records",
        f"min(CASE WHEN campaign_name IS NULL THEN NULL {error_cases} END) AS fault",
    )
    file_stats = aggregate(
        key_stats,
        [*UPLOAD_KEYS, "has_all_columns"],
        "min(fault) AS fault",
        "sum(IF(campaign_name IS NULL, 0, records)) AS named",
        "sum(IF(campaign_name IS NULL, records, 0)) AS unnamed",
        "count(campaign_name) AS keys",
    )
    status = first_matching_label(
        {"missing_columns": "NOT has_all_columns", "bad_value": "fault IS NOT NULL"},
        "accepted",
    )
    return file_stats.selectExpr(
        *UPLOAD_KEYS,
        f"{status} AS status",
        "fault.record_no AS bad_record_no",
        "fault.field AS bad_field",
        "fault.cell AS bad_cell",
        "IF(status = 'accepted', named, 0) AS rows_loaded",
        "IF(status = 'accepted', unnamed, 0) AS rows_skipped",
        "IF(status = 'accepted', named - keys, 0) AS key_collisions",
    )


def accepted_rows(records: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the campaign rows of accepted uploads, with a ``record_key`` hashed from platform, date and campaign."""
    rejected_uploads = validation_results.filter("status != 'accepted'").select(
        *UPLOAD_KEYS
    )
    return join_skewed(
        filter_campaign_rows(records), rejected_uploads, UPLOAD_KEYS, "left_anti"
    ).selectExpr(
        "*", "sha1(concat_ws('|', platform, report_date, campaign_name)) AS record_key"
    )


def newest_rows(rows: DataFrame) -> DataFrame:
    """Keep the latest row per platform, date and campaign, so re-exports replace figures without double counting."""
    order_by = "file_version DESC, file_path DESC, record_no DESC"
    return first_per_key(
        rows, prepend_hash_key(["platform", "report_date", "campaign_name"]), order_by
    )


def _filter_platform_files(spend_files: DataFrame) -> DataFrame:
    platform = extract_or_null(
        "file_path", rf"(?s)^spend/({'|'.join(PLATFORMS)})/.*\.(?i:csv)\z"
    )
    return spend_files.selectExpr(
        *UPLOAD_KEYS, f"{platform} AS platform", "content"
    ).filter("platform IS NOT NULL")


def _parse_small_files(uploads: DataFrame) -> DataFrame:
    files = _with_column_positions(
        uploads.selectExpr(
            "* EXCEPT (content)", f"{split_records(_CONTENT_WITHOUT_BOM)} AS records"
        ),
        "get(records, 0)",
    )
    explode_expr = (
        "posexplode(IF(has_all_columns, records, array(''))) AS (record_no, record)"
    )
    return files.selectExpr("* EXCEPT (records)", explode_expr).repartition(
        *UPLOAD_KEYS, "record_no"
    )


def _parse_large_files(uploads: DataFrame, chunk_size: int) -> DataFrame:
    records = materialize(
        split_records_chunked(
            uploads, (*UPLOAD_KEYS, "platform"), _CONTENT_WITHOUT_BOM, chunk_size
        ),
        "csv_records",
    )
    column_positions = _with_column_positions(
        records.filter("record_no = 0").select(*UPLOAD_KEYS, "record"), "record"
    ).drop("record")
    return join_skewed(records, column_positions, UPLOAD_KEYS, "inner").filter(
        "has_all_columns OR record_no = 0"
    )


def _with_column_positions(files: DataFrame, header: str) -> DataFrame:
    """Add each field's header index as ``<field>_at``, plus a ``has_all_columns`` flag."""
    header_names = (
        f"transform({split_cells(header)}, cell -> lower({unquote_cell('cell')}))"
    )
    with_positions = files.selectExpr("*", f"{header_names} AS headers").selectExpr(
        "* EXCEPT (headers)",
        *(
            f"array_max(transform(headers, (name, i) -> IF({is_in('name', aliases)}, i, NULL))) AS {field}_at"
            for field, aliases in HEADER_ALIASES.items()
        ),
    )
    has_all_columns = " AND ".join(
        f"{field}_at IS NOT NULL" for field in HEADER_ALIASES
    )
    return with_positions.selectExpr("*", f"{has_all_columns} AS has_all_columns")


def _parse_date(year_first: str) -> str:
    return f"IF({matches(year_first, _YEAR_FIRST_DATE_PATTERN)}, try_cast(replace({year_first}, '/', '-') AS DATE), NULL)"


def _clean_number(cell: str) -> str:
    """Strip currency symbols and other non-numeric text from a cell.

    Parentheses are kept so that accounting-style negatives fail the number pattern, as decimal commas do.
    """
    return f"regexp_replace({cell}, '[^0-9.,()-]', '')"


def _normalize_us_number(cleaned: str) -> str:
    """Remove thousands separators from a cleaned number, returning null for ambiguous formats."""
    return f"""CASE WHEN {cleaned} IN ('', '-', '.', '-.') THEN '0'
        WHEN {matches(cleaned, _US_NUMBER_PATTERN)} THEN replace({cleaned}, ',', '') END"""


def _truncate_to_bigint(number: str) -> str:
    return f"try_cast(try_cast({number} AS DECIMAL(38, 18)) AS BIGINT)"
