"""Sheet, column and label definitions for the two workbook types.

A *register* is a monthly snapshot of all generators. A *production return* contains a year of monthly
values per plant, fuel and prime mover, and is republished throughout the year.
"""

from typing import NamedTuple


class Field(NamedTuple):
    """A table column and its source sheet header."""

    name: str
    header: str
    type: str = "string"


class SheetRoute(NamedTuple):
    """A register sheet, the suffix used to tag its rows and its lifecycle stage."""

    sheet_name: str
    suffix: str
    stage: str


class Metric(NamedTuple):
    """A family of twelve monthly columns that is published as a time series."""

    family: str
    label: str
    wording: str


MONTH_NAMES = (
    "JANUARY",
    "FEBRUARY",
    "MARCH",
    "APRIL",
    "MAY",
    "JUNE",
    "JULY",
    "AUGUST",
    "SEPTEMBER",
    "OCTOBER",
    "NOVEMBER",
    "DECEMBER",
)
MONTHS = tuple(name[:3] for name in MONTH_NAMES)

FIRST_YEAR = 1900
LAST_YEAR = 2100

# Strings treated as null in a raw workbook or CSV file.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Sentinel values that publishers use for blank cells.
PLACEHOLDER = "."
BLANK_DATE_PART = " "
BLANK_FUEL_CODE = "   "

# Register sheets to ingest, in load order.
REGISTER_ROUTES = (
    SheetRoute("Operating", "_op", "operating"),
    SheetRoute("Planned", "_planned", "planned"),
    SheetRoute("Operating_PR", "_op_pr", "operating"),
    SheetRoute("Planned_PR", "_planned_pr", "planned"),
    SheetRoute("Canceled or Postponed", "_cancel", "canceled"),
    SheetRoute("Retired", "_retired", "retired"),
    SheetRoute("Retired_PR", "_retired_pr", "retired"),
)
REGISTER_HEADER_MARKER = "Entity ID"

# Retired sheets use different date headers and have no status column.
RETIREMENT_HEADERS = ("Retirement Month", "Retirement Year")
RETIRED_STATUS = (
    "(OS) Out of service and NOT expected to return to service in next calendar year"
)

# Register sheet schema.
REGISTER_FIELDS = (
    Field("entity_id", "Entity ID", "bigint"),
    Field("entity_name", "Entity Name"),
    Field("plant_id", "Plant ID", "bigint"),
    Field("plant_name", "Plant Name"),
    Field("plant_state", "Plant State"),
    Field("county", "County"),
    Field("balancing_authority_code", "Balancing Authority Code"),
    Field("sector", "Sector"),
    Field("unit_code", "Unit Code"),
    Field("technology", "Technology"),
    Field("generator_id", "Generator ID"),
    Field("energy_source_code", "Energy Source Code"),
    Field("status", "Status"),
    Field("nameplate_capacity_mw", "Nameplate Capacity (MW)", "double"),
    Field("dc_net_capacity_mw", "DC Net Capacity (MW)", "double"),
    Field("net_summer_capacity_mw", "Net Summer Capacity (MW)", "double"),
    Field("net_winter_capacity_mw", "Net Winter Capacity (MW)", "double"),
    Field("latitude", "Latitude", "double"),
    Field("longitude", "Longitude", "double"),
    Field("operating_month", "Operating Month"),
    Field("operating_year", "Operating Year"),
    Field("planned_operation_month", "Planned Operation Month"),
    Field("planned_operation_year", "Planned Operation Year"),
    Field("planned_retirement_month", "Planned Retirement Month"),
    Field("planned_retirement_year", "Planned Retirement Year"),
)

# Required keys: register rows missing any of these are excluded from the inventory.
REGISTER_KEYS = tuple(
    field
    for field in REGISTER_FIELDS
    if field.name in ("plant_id", "plant_name", "generator_id")
)

# Production data is read from the first sheet whose name contains the keyword, below the header marker.
PRODUCTION_SHEET_KEYWORD = "generation"
PRODUCTION_HEADER_MARKER = "plant id"

# Published metrics: column family, short label, and display text used in sensor names.
NET_GENERATION = Metric("netgen", "generation", "Generation")
GROSS_GENERATION = Metric("grossgen", "gross-generation", "Gross Generation")
ELECTRIC_FUEL = Metric(
    "elec_mmbtu", "quantity-consumed-electricity", "Quantity Consumed For Electricity"
)
TOTAL_FUEL = Metric("tot_mmbtu", "total-fuel-consumed", "Total Fuel Consumed")
METRICS = (NET_GENERATION, GROSS_GENERATION, ELECTRIC_FUEL, TOTAL_FUEL)

# All monthly column families. Fuel in physical units is reported but not published.
COLUMN_FAMILIES = ("quantity", "tot_mmbtu", "elec_mmbtu", "netgen", "grossgen")


def month_columns(family: str) -> list[str]:
    """Return a family's twelve monthly column names in calendar order."""
    return [f"{family}_{month.lower()}" for month in MONTHS]


METRIC_COLUMNS = tuple(
    column for metric in METRICS for column in month_columns(metric.family)
)


def production_header(column_name: str) -> str:
    """Convert a column name to its canonical production header."""
    return column_name.replace("_", " ").upper()


def _build_production_fields(*names: str) -> tuple[Field, ...]:
    return tuple(Field(name, production_header(name)) for name in names)


# Plant dimension columns of a production return, in output order.
DIMENSION_FIELDS = (
    Field("plant_id", "PLANT ID", "bigint"),
    *_build_production_fields(
        "combined_heat_and_power_plant",
        "nuclear_unit_id",
        "plant_name",
        "operator_name",
        "operator_id",
        "state",
        "census_region",
        "nerc_region",
        "reserved",
        "naics_code",
        "sector_number",
        "sector_name",
        "reported_prime_mover",
        "reported_fuel_type_code",
        "mer_fuel_type_code",
        "balancing_authority_code",
        "respondent_frequency",
        "physical_unit_label",
    ),
)

YEAR_FIELD = Field("year", "YEAR")
TOTAL_FIELDS = (
    *_build_production_fields(
        "total_fuel_consumption_quantity",
        "elec_fuel_consumption_quantity",
        "total_fuel_consumption_mmbtu",
        "elec_fuel_consumption_mmbtu",
    ),
    Field("net_generation_mwh", "NET GENERATION (MEGAWATTHOURS)"),
)
PRODUCTION_FIELDS = (
    *DIMENSION_FIELDS,
    *_build_production_fields(
        *(column for family in COLUMN_FAMILIES for column in month_columns(family))
    ),
    *TOTAL_FIELDS,
    YEAR_FIELD,
)

# Required keys: production rows missing any of these are excluded from the series.
PRODUCTION_KEYS = (DIMENSION_FIELDS[0], YEAR_FIELD)

# Production header aliases, used only when a sheet lacks the canonical header.
HEADER_ALIASES = {"EIA SECTOR NUMBER": "SECTOR NUMBER"}

# Annual total column for each family.
ANNUAL_TOTALS = {
    "quantity": "total_fuel_consumption_quantity",
    "tot_mmbtu": "total_fuel_consumption_mmbtu",
    "elec_mmbtu": "elec_fuel_consumption_mmbtu",
    "netgen": "net_generation_mwh",
}

# Substring replacements that normalise production headers across years. Order matters:
# MMBTUSEP must be split before MMBTUS is replaced with MMBTU.
HEADER_REWRITES = (
    ("JANUARY", "JAN"),
    ("FEBRUARY", "FEB"),
    ("MARCH", "MAR"),
    ("APRIL", "APR"),
    ("JUNE", "JUN"),
    ("JULY", "JUL"),
    ("AUGUST", "AUG"),
    ("SEPTEMBER", "SEP"),
    ("OCTOBER", "OCT"),
    ("NOVEMBER", "NOV"),
    ("DECEMBER", "DEC"),
    ("ELECTRIC", "ELEC"),
    ("&", "AND"),
    ("MMBTUJAN", "MMBTU JAN"),
    ("MMBTUFEB", "MMBTU FEB"),
    ("MMBTUMAR", "MMBTU MAR"),
    ("MMBTUAPR", "MMBTU APR"),
    ("MMBTUMAY", "MMBTU MAY"),
    ("MMBTUJUN", "MMBTU JUN"),
    ("MMBTUJUL", "MMBTU JUL"),
    ("MMBTUAUG", "MMBTU AUG"),
    ("MMBTUSEP", "MMBTU SEP"),
    ("MMBTUOCT", "MMBTU OCT"),
    ("MMBTUNOV", "MMBTU NOV"),
    ("MMBTUDEC", "MMBTU DEC"),
    ("MMBTUPER", "MMBTU PER"),
    ("MMBTUS", "MMBTU"),
    ("NUCLEAR UNIT I.D.", "NUCLEAR UNIT ID"),
    ("PLANT STATE", "STATE"),
    ("RESERVED ", "RESERVED"),
    ("AER FUEL TYPE CODE", "MER FUEL TYPE CODE"),
)

# Code, description and (where present) group headers for each type of code list file.
CODE_LIST_HEADERS = {
    "energy": ("Energy Source Code", "Energy Source Description", "Grouping"),
    "mover": ("Prime Mover Code", "Prime Mover Description"),
    "mer": ("fuel_code", "description"),
}
