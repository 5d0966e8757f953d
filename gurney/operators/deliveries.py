"""Parse delivered CSV files, stored as text in a table, into staging rows.

Spark's CSV reader repairs malformed quoting heuristically and cannot report the offending file and
line. Deliveries are therefore split and validated against RFC 4180 with column expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    length,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    substring_index,
    transform,
    unix_date,
    unix_seconds,
    when,
)

from gurney.functions.columns import prevent_pushdown
from gurney.functions.dates import week_start
from gurney.functions.text import real_date
from gurney.operators.ordering import top_k_per_group
from gurney.schemas import RAW_INSTALLATION, RAW_REGION
from gurney.session import materialize

# Expected columns for each kind of extract. File names start with by_<kind>_.
COLUMNS_BY_KIND = {"installation": RAW_INSTALLATION.names, "region": RAW_REGION.names}
DELIVERY_COLUMNS = ("file_id", "file_path", "landed_at")
REFUSED = "refused"

_PATH_PATTERN = r"\A([^/]+)/by_(installation|region)_([^/]+)\.csv\z"


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each file path, without shuffling file content."""
    order = [desc("landed_at"), desc("file_id")]
    return top_k_per_group(
        deliveries.select(*DELIVERY_COLUMNS), ["file_path"], order, 1
    ).drop("position")


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's ``kind``, expected ``header``, and rejection ``reason`` (null if valid)."""
    file_name = substring_index("file_path", "/", -1)
    kind = coalesce(
        *(when(file_name.startswith(f"by_{kind}_"), kind) for kind in COLUMNS_BY_KIND)
    )
    headers = {kind: ",".join(columns) for kind, columns in COLUMNS_BY_KIND.items()}
    first_line = regexp_replace(
        substring_index(_normalize_line_endings(), "\n", 1), r"\A\x{FEFF}", ""
    )
    kind_error = when(col("kind").isNull(), "unknown_kind")
    return (
        files.withColumn("kind", kind)
        .withColumn("header", _value_for_kind(headers))
        .withColumn(
            "reason", kind_error.when(first_line != col("header"), "bad_header")
        )
    )


def split_lines(validated_files: DataFrame) -> DataFrame:
    """Return one row per data line and per rejected file. ``fields`` is null if badly quoted."""
    raw_lines = when(col("reason").isNull(), split(_normalize_line_endings(), "\n"))
    file_cols = ("file_id", "kind", "reason")
    lines = validated_files.select(
        *file_cols, "header", posexplode_outer(raw_lines).alias("index", "line")
    )
    line = col("line")
    fields = when(line.contains('"'), _parse_quoted_fields(line)).otherwise(
        split(line, ",")
    )
    is_data = (col("index") > 0) & (line != "") & (line != col("header"))
    return lines.where(is_data | line.isNull()).select(
        *file_cols,
        (col("index") + 1).alias("line_no"),
        "line",
        prevent_pushdown(fields).alias("fields"),
    )


def parse_files(validated_files: DataFrame) -> DataFrame:
    """Return one row per data line and per rejected file, with ``outcome`` its kind or ``REFUSED``.

    Accepted rows have their kind's string columns. Rejected rows have ``line`` and ``reason``.
    """
    lines = split_lines(validated_files).withColumn(
        "reason", coalesce("reason", _line_rejection_reason())
    )
    is_rejected = col("reason").isNotNull()

    def extract_field(name: str) -> Column:
        index = _value_for_kind(
            {
                kind: names.index(name)
                for kind, names in COLUMNS_BY_KIND.items()
                if name in names
            }
        )
        return when(~is_rejected, nullif(get("fields", index), lit(""))).alias(name)

    return lines.select(
        "file_id",
        *map(
            extract_field,
            dict.fromkeys(name for names in COLUMNS_BY_KIND.values() for name in names),
        ),
        *(
            when(is_rejected, col(name)).alias(name)
            for name in ("line_no", "line", "reason")
        ),
        when(is_rejected, REFUSED).otherwise(col("kind")).alias("outcome"),
    )


def filter_by_outcome(parsed: DataFrame, outcome: str) -> DataFrame:
    """Return the staging rows of one kind, or the rejected rows, with their source ``file_id``."""
    rows = parsed.where(col("outcome") == outcome)
    if outcome == REFUSED:
        return rows.select("file_id", "line_no", "line", "reason")
    return rows.select(*COLUMNS_BY_KIND[outcome], "file_id")


def audit_weekly_deliveries(files: DataFrame) -> DataFrame:
    """Classify each network's weekly extracts as complete, incomplete or missing.

    A week is complete if both files for one of its dates contain data in their latest delivery.
    ``delay_days`` is the maximum first-delivery delay among the week's files, in UTC days.
    """
    has_data = _normalize_line_endings().rlike(r"[^\n]\n++[^\n]")
    landed_day = floor(unix_seconds("landed_at") / 86_400)
    date = real_date(regexp_extract("file_path", _PATH_PATTERN, 3))
    per_path = materialize(
        files.where(col("file_path").rlike(_PATH_PATTERN))
        .select(*DELIVERY_COLUMNS, has_data.alias("filled"))
        .groupBy("file_path")
        .agg(
            regexp_extract("file_path", _PATH_PATTERN, 1).alias("network"),
            date.alias("date"),
            F.max(struct("landed_at", "file_id", "filled"))["filled"].alias("filled"),
            count("*").alias("n_deliveries"),
            (F.min(landed_day) - unix_date(date)).cast("int").alias("delay_days"),
        )
    )
    delivery_aggs = F.sum("n_deliveries").alias("n_deliveries"), F.max(
        "delay_days"
    ).alias("delay_days")
    has_all_kinds = count_if("filled") == len(COLUMNS_BY_KIND)
    per_date = per_path.groupBy("network", "date").agg(
        has_all_kinds.alias("is_pair"), *delivery_aggs
    )
    status = (
        when(bool_or("is_pair"), "complete").otherwise("incomplete").alias("status")
    )
    per_week = per_date.groupBy("network", week_start("date").alias("week_start")).agg(
        status, *delivery_aggs
    )

    week_bounds = map(week_start, (F.min("date"), F.max("date")))
    week_starts = per_path.agg(sequence(*week_bounds, expr("INTERVAL 7 DAYS"))).scalar()
    networks = per_path.select("network").distinct().withColumn("mondays", week_starts)
    expected_weeks = networks.select("network", explode("mondays").alias("week_start"))
    audited = expected_weeks.join(per_week, ["network", "week_start"], "left")
    return audited.fillna({"status": "missing", "n_deliveries": 0})


def _normalize_line_endings() -> Column:
    return replace("content", lit("\r\n"), lit("\n"))


def _value_for_kind(values: dict[str, Column | str | int]) -> Column:
    return coalesce(
        *(when(col("kind") == kind, value) for kind, value in values.items())
    )


def _line_rejection_reason() -> Column:
    expected_count = _value_for_kind(
        {kind: len(columns) for kind, columns in COLUMNS_BY_KIND.items()}
    )
    quoting_error = when(col("fields").isNull(), "broken_quoting")
    return quoting_error.when(size("fields") != expected_count, "wrong_field_count")


def _parse_quoted_fields(line: Column) -> Column:
    """Parse a CSV line that contains quotes into fields, or null if the quoting is malformed.

    Splitting on quotes yields alternating unquoted and quoted parts. A valid unquoted part is
    either empty (an escaped quote) or begins and ends with a comma. Its commas are replaced with
    newlines, which no field can contain, and the line is then split on those.
    """
    parts = split(concat(lit(","), line, lit(",")), '"')

    def decode_part(part: Column, index: Column) -> Column:
        is_delimited = part.startswith(",") & part.endswith(",")
        unquoted = when(part == "", '"').when(
            is_delimited, replace(part, lit(","), lit("\n"))
        )
        return when(index % 2 == 0, unquoted).otherwise(part)

    def split_fields(text: Column) -> Column:
        # An unclosed quote leaves the final comma unreplaced, so the result is null.
        return when(
            text.endswith("\n"), split(text.substr(lit(2), length(text) - 2), "\n")
        )

    return aggregate(
        transform(parts, decode_part),
        lit(""),
        lambda acc, x: concat(acc, x),
        split_fields,
    )
