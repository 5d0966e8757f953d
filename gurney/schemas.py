"""Metric constants and table schemas."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The five published metrics, in the order their column blocks appear in a report row.
PATIENTS = "patients_sur_civiere"
STAYS_24H = "patients_24h_plus"
STAYS_48H = "patients_48h_plus"
VISITS = "visites_totales_veille"
OCCUPANCY = "taux_occupation"
METRICS = (PATIENTS, STAYS_24H, STAYS_48H, VISITS, OCCUPANCY)

# Occupancy is a percentage; a facility above this threshold is overloaded.
FULL_OCCUPANCY = 100

# Values of is_region_total. Region totals are stored in the same tables as facility rows.
FACILITY = 0
REGION_TOTAL = 1

# Grain of the fact table. Reports overlap, so several facts may share the same key.
GRAIN = ("installation_id", "date", "metric")


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def text_schema(*column_names: str) -> StructType:
    return _build_schema(**dict.fromkeys(column_names, StringType()))


REPORT_PAGES = _build_schema(
    report_id=StringType(),
    page_no=IntegerType(),
    page_text=StringType(),
    tables=ArrayType(ArrayType(ArrayType(StringType()))),
)
EXTRACT_FILES = _build_schema(
    file_id=LongType(),
    file_path=StringType(),
    landed_at=TimestampType(),
    content=StringType(),
)
RAW_REGION = text_schema("region", "civ", "date", "metric", "value", "extraction_date")
RAW_INSTALLATION = text_schema(
    "region_code",
    "region_name",
    "installation",
    "civ",
    "date",
    "metric",
    "value",
    "is_region_total",
    "extraction_date",
)
STAGING_BATCHES = StructType([StructField("loaded_on", DateType()), *RAW_INSTALLATION])
DIM_REGION = text_schema("region_code", "region_name")
DIM_INSTALLATION = _build_schema(
    installation_id=LongType(),
    installation_name=StringType(),
    region_code=StringType(),
    stretchers=IntegerType(),
)
FACT_ED_DAILY = _build_schema(
    fact_id=LongType(),
    installation_id=LongType(),
    date=DateType(),
    metric=StringType(),
    value=DoubleType(),
    is_region_total=IntegerType(),
)
DATE_CORRECTIONS = _build_schema(
    correction_id=LongType(),
    installation=StringType(),
    extraction_date=StringType(),
    date=StringType(),
    new_extraction_date=StringType(),
    new_date=StringType(),
)
MERGE_DECISIONS = _build_schema(
    decision_id=LongType(),
    installation_id=LongType(),
    other_id=LongType(),
    revoked_on=DateType(),
)

SCHEMAS = {
    "report_pages": REPORT_PAGES,
    "extract_files": EXTRACT_FILES,
    "raw_region": RAW_REGION,
    "raw_installation": RAW_INSTALLATION,
    "staging_batches": STAGING_BATCHES,
    "dim_region": DIM_REGION,
    "dim_installation": DIM_INSTALLATION,
    "fact_ed_daily": FACT_ED_DAILY,
    "date_corrections": DATE_CORRECTIONS,
    "merge_decisions": MERGE_DECISIONS,
}

# Metadata columns that jobs store with a table but hide from readers: the row's source report date
# and the number of later batches that contained an older report. Null means unknown.
# To be reversible, merges also store each fact's original installation ID and full retired rows.
METADATA_SCHEMAS = {
    "dim_region": _build_schema(report_date=DateType()),
    "dim_installation": _build_schema(report_date=DateType()),
    "fact_ed_daily": _build_schema(
        report_date=DateType(), n_late=IntegerType(), original_id=LongType()
    ),
    "displaced_facts": _build_schema(report_date=DateType(), n_late=IntegerType()),
    "installation_aliases": _build_schema(
        region_code=StringType(),
        stretchers=IntegerType(),
        is_region_total=IntegerType(),
        report_date=DateType(),
    ),
}
