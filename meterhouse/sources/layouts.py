"""File layouts and schemas of the distributor's exports.

Types are declared explicitly because schema inference would read the tariff code ``01`` as 1.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from meterhouse.functions.dates import read_iso_date
from meterhouse.functions.values import read_integer, read_number, map_labels

TEST = "test"
TRAIN = "train"

# Raw values of a request's completion status.
STATUS_TOKENS = {"compl": True, "incompl": False}
# Tokens that represent a missing value in the theft and contract exports.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")


def read_status(text: Column | str) -> Column:
    """Parse a request's completion status as a boolean. Unrecognised tokens become null."""
    return map_labels(text, STATUS_TOKENS)


TYPE_PARSERS: Mapping[str, Callable[[Column], Column]] = {
    "bigint": read_integer,
    "double": read_number,
    "date": read_iso_date,
    "boolean": read_status,
}


@dataclass(frozen=True, eq=False)
class ExportLayout:
    """The source files, schema and parsing options of one export.

    ``types`` maps column names to data types. A column's header is its upper-cased name unless
    overridden in ``headers``. ``files`` maps each split to its file; an export without splits uses
    the key ``None``. Blank strings become null if ``blank_is_null`` is set, and ``''`` otherwise.
    If ``positioned`` is set, each row includes its row number in the source file.
    """

    name: str
    files: Mapping[str | None, str]
    types: Mapping[str, str]
    headers: Mapping[str, str] = field(default_factory=dict)
    blank_is_null: bool = False
    positioned: bool = False

    @property
    def table(self) -> str:
        """The name of the raw table."""
        return f"raw_{self.name}"

    @property
    def has_splits(self) -> bool:
        """Whether the export is split into test and train files."""
        return None not in self.files

    @property
    def loaded_types(self) -> dict[str, str]:
        """The source column types after loading. Status columns remain strings until staging."""
        return {
            name: "string" if data_type == "boolean" else data_type
            for name, data_type in self.types.items()
        }

    @property
    def table_types(self) -> dict[str, str]:
        """All column types of the raw table, including the lineage columns."""
        split_types = {"file_split": "string"} if self.has_splits else {}
        position_types = {"file_row": "bigint"} if self.positioned else {}
        return self.loaded_types | split_types | position_types

    def header(self, column: str) -> str:
        """Return a column's header in the source files."""
        return self.headers.get(column, column.upper())

    def filled(self, text: Column) -> Column:
        """Replace this export's missing-value tokens with null."""
        return when(
            ~text.isin(*MISSING_TOKENS) if self.blank_is_null else text != "", text
        )

    def value(self, text: Column, data_type: str) -> Column:
        """Parse a string column as ``data_type``. Malformed values become null."""
        if data_type != "string":
            return TYPE_PARSERS[data_type](text)
        return self.filled(text) if self.blank_is_null else coalesce(text, lit(""))


_HOLDER_KEY_TYPES = {"acct_nbr": "string", "successor": "bigint"}

# The file names, column names and types of the exports.
CONSUMPTIONS = ExportLayout(
    "consumptions",
    {TEST: "Consumptions_TEST.csv", TRAIN: "Consumptions_TRAIN.csv"},
    {
        **_HOLDER_KEY_TYPES,
        "ms_meter_nbr": "string",
        "bs_rate": "string",
        "css_ms_hs_use": "double",
        "measurement_date": "date",
    },
    positioned=True,
)
RECORDS = ExportLayout(
    "records",
    {TEST: "Records_TEST.csv", TRAIN: "Records_TRAIN.csv"},
    {
        **_HOLDER_KEY_TYPES,
        "voltage": "string",
        "contract_capacity": "double",
        "parno": "string",
        "xrhsh": "string",
        "acct_control": "bigint",
        "acct_wgs84_x": "double",
        "acct_wgs84_y": "double",
    },
)
REPRESENTATIONS = ExportLayout(
    "representations",
    {TEST: "Representations_TEST.csv", TRAIN: "Representations_TRAIN.csv"},
    {
        **_HOLDER_KEY_TYPES,
        "supplier": "string",
        "supplier_to": "string",
        "start_date": "string",
        "end_date": "date",
    },
    blank_is_null=True,
)
REQUESTS = ExportLayout(
    "requests",
    {TEST: "Requests_TEST.csv", TRAIN: "Requests_TRAIN.csv"},
    {
        **_HOLDER_KEY_TYPES,
        "request_type": "string",
        "compl_request_status": "boolean",
        "request_date": "date",
        "completion_date": "date",
    },
    positioned=True,
)
THEFTS = ExportLayout(
    "thefts",
    {None: "PowerThefts_TRAIN.csv"},
    {
        **_HOLDER_KEY_TYPES,
        "initial_detection_date": "string",
        "detection_date": "string",
        "hmanaf": "date",
        "non_registered_energy": "double",
        "simeio_entopismou": "string",
        "tropos_entopismou": "string",
    },
    headers={
        "simeio_entopismou": "ΣΗΜΕΙΟ_ΕΝΤΟΠΙΣΜΟΥ",
        "tropos_entopismou": "ΤΡΟΠΟΣ_ΕΝΤΟΠΙΣΜΟΥ",
    },
    blank_is_null=True,
)
TESTS = ExportLayout(
    "tests",
    {None: "Successors_TEST.csv"},
    {**_HOLDER_KEY_TYPES, "prediction": "double"},
)
POWERS = ExportLayout(
    "powers", {None: "PARNO.csv"}, {"parno": "string", "description": "string"}
)
RATES = ExportLayout(
    "rates", {None: "BS_RATE.csv"}, {"bs_rate": "string", "description": "string"}
)
SUPPLIERS = ExportLayout(
    "suppliers",
    {None: "SUPPLIER.csv"},
    {"supplier": "string", "supplier_name": "string"},
)
USES = ExportLayout(
    "uses", {None: "XRHSH.csv"}, {"xrhsh": "string", "description": "string"}
)

DELIVERY_LAYOUTS = (CONSUMPTIONS, RECORDS, REPRESENTATIONS, REQUESTS, THEFTS)
ACCOUNT_LAYOUTS = (*DELIVERY_LAYOUTS, TESTS)
LOOKUP_LAYOUTS = (POWERS, RATES, SUPPLIERS, USES)
ALL_LAYOUTS = (*ACCOUNT_LAYOUTS, *LOOKUP_LAYOUTS)
