"""Source table definitions: schemas, column parsers and primary keys."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dealerlake.functions.parsing import (
    amount,
    day,
    parse_flag,
    parse_identifier,
    quantity,
    text,
)
from dealerlake.operators.cleaning import convert_columns
from dealerlake.operators.spreading import RangePartitioner
from dealerlake.operators.versions import get_latest_per_key

# Metadata columns that the extractor prepends to the ERP columns, with their types.
_SEQ_ENVELOPE = {"seq": "BIGINT"}
_TIMESTAMPED_ENVELOPE = {"seq": "BIGINT", "extracted_at": "TIMESTAMP"}


@dataclass(frozen=True, eq=False)
class Source:
    """A source table in the landing zone. All business columns arrive as strings.

    Attributes:
        name: Table name in the bronze layer.
        landed_as: Table name in the landing zone.
        envelope: Extractor metadata columns. A higher ``seq`` marks a newer version of a record.
        readers: Parser function for each business column.
        key: Primary key columns, compared after parsing.
        may_be_blank: Key columns that are allowed to be blank.
        document: Key column holding the sequential document number.
        watermark_column: Date column used for incremental loads.
        config_name: Code list to select when the landing table contains several.
    """

    name: str
    landed_as: str
    envelope: Mapping[str, str]
    readers: Mapping[str, Callable[[str], str]]
    key: tuple[str, ...] = ()
    may_be_blank: tuple[str, ...] = ()
    document: str | None = None
    watermark_column: str | None = None
    config_name: str | None = None

    @property
    def table_name(self) -> str:
        """The bronze table name used in load reports."""
        return f"bronze_{self.name}"

    @property
    def schema(self) -> str:
        """The schema of the landing files, as a DDL string."""
        column_types = {**self.envelope, **dict.fromkeys(self.readers, "STRING")}
        return ", ".join(
            f"{name} {data_type}" for name, data_type in column_types.items()
        )

    @property
    def is_deletion(self) -> str:
        """The SQL predicate that matches delete records among parsed rows."""
        return "change_mode = 'D'" if "change_mode" in self.readers else "false"

    @property
    def key_values(self) -> list[str]:
        """The SQL expressions that parse the key columns of a raw row."""
        return [self.value(name) for name in self.key]

    def value(self, column: str) -> str:
        """Return the SQL expression that parses a raw column."""
        return self.readers[column](column)

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Parse every business column into its target type."""
        return convert_columns(raw_df, self.readers)

    def keyed(self, raw_df: DataFrame) -> DataFrame:
        """Filter out raw rows with a blank value in any required key column."""
        required_columns = [name for name in self.key if name not in self.may_be_blank]
        return raw_df.where(
            " AND ".join(f"{self.value(name)} <> ''" for name in required_columns)
        )

    def newest(
        self, raw_df: DataFrame, spread: RangePartitioner | None = None
    ) -> DataFrame:
        """Return the latest parsed record for each key, including deletes.

        Only key columns are parsed before the shuffle; the rest are parsed after deduplication.
        """
        key_parsers = {name: self.readers[name] for name in self.key}
        value_parsers = {
            name: parser
            for name, parser in self.readers.items()
            if name not in key_parsers
        }
        return convert_columns(
            get_latest_per_key(
                convert_columns(self.keyed(raw_df), key_parsers), self.key, spread
            ),
            value_parsers,
        )

    def current(self, raw_df: DataFrame) -> DataFrame:
        """Return the latest parsed record for each key, excluding deleted records."""
        return self.newest(raw_df).where(f"NOT ({self.is_deletion})")


CUSTOMER = Source(
    name="customer",
    landed_as="customer_raw",
    envelope=_SEQ_ENVELOPE,
    readers={
        "customer_number": parse_identifier,
        "name1": text,
        "name2": text,
        "street": text,
        "city": text,
        "region": text,
        "postal_code": text,
        "country": text,
        "tel_number": text,
        "email": text,
        "stcd1": text,
        "stcd2": text,
        "loevm": parse_flag,
        "erdat": day,
    },
    key=("customer_number",),
)

SELLER = Source(
    name="seller",
    landed_as="seller_raw",
    envelope=_SEQ_ENVELOPE,
    readers={
        "seller_id": parse_identifier,
        "seller_name": text,
        "document": text,
        "phone": text,
        "email": text,
        "erdat": day,
    },
    key=("seller_id",),
)

MATERIAL = Source(
    name="material",
    landed_as="material_raw",
    envelope=_SEQ_ENVELOPE,
    readers={
        "matnr": parse_identifier,
        "mtart": text,
        "matkl": text,
        "spart": text,
        "meins": text,
        "mfrnr": text,
        "maktx": text,
        "spras": text,
        "werks": text,
        "ersda": day,
    },
    key=("matnr", "spras", "werks"),
    may_be_blank=("werks",),
)

EQUIPMENT = Source(
    name="equipment",
    landed_as="equipment_raw",
    envelope=_SEQ_ENVELOPE,
    readers={
        "equnr": parse_identifier,
        "eqktx": text,
        "sernr": text,
        "matnr": parse_identifier,
        "charge": text,
        "swerk": text,
        "erdat": day,
    },
    key=("equnr",),
)

SALES_ORDER = Source(
    name="sales_order",
    landed_as="sales_order_raw",
    envelope=_TIMESTAMPED_ENVELOPE,
    readers={
        "change_mode": text,
        "vbeln": parse_identifier,
        "posnr": parse_identifier,
        "auart": text,
        "vkorg": text,
        "vtweg": text,
        "spart": text,
        "kunnr": parse_identifier,
        "matnr": parse_identifier,
        "arktx": text,
        "kwmeng": quantity,
        "vrkme": text,
        "netwr": amount,
        "waerk": text,
        "audat": day,
        "abgru": text,
        "werks": text,
        "parnr": parse_identifier,
        "erdat": day,
    },
    key=("vbeln", "posnr"),
    document="vbeln",
    watermark_column="erdat",
)

BILLING = Source(
    name="billing",
    landed_as="billing_raw",
    envelope=_TIMESTAMPED_ENVELOPE,
    readers={
        "change_mode": text,
        "vbeln": parse_identifier,
        "posnr": parse_identifier,
        "fkart": text,
        "fkdat": day,
        "vkorg": text,
        "vtweg": text,
        "spart": text,
        "kunag": parse_identifier,
        "kunrg": parse_identifier,
        "netwr_h": amount,
        "waerk": text,
        "bukrs": text,
        "vbtyp": text,
        "rfbsk": text,
        "fksto": parse_flag,
        "sfakn": text,
        "matnr": parse_identifier,
        "arktx": text,
        "fkimg": quantity,
        "vrkme": text,
        "netwr_i": amount,
        "mwsbp": amount,
        "werks": text,
        "matkl": text,
        "pstyv": text,
        "aubel": parse_identifier,
        "aupos": parse_identifier,
        "charg": text,
        "parnr": parse_identifier,
        "erdat": day,
    },
    key=("vbeln", "posnr"),
    document="vbeln",
    watermark_column="erdat",
)

RECEIVABLE = Source(
    name="receivable",
    landed_as="receivable_raw",
    envelope=_TIMESTAMPED_ENVELOPE,
    readers={
        "change_mode": text,
        "bukrs": text,
        "kunnr": parse_identifier,
        "belnr": text,
        "gjahr": text,
        "buzei": text,
        "budat": day,
        "bldat": day,
        "zfbdt": day,
        "dmbtr": amount,
        "shkzg": text,
        "waers": text,
        "augbl": text,
        "augdt": day,
        "zterm": text,
        "xblnr": text,
        "vbeln": parse_identifier,
    },
    key=("bukrs", "kunnr", "belnr", "gjahr", "buzei"),
    document="belnr",
    watermark_column="budat",
)

CHANGE_LOG = Source(
    name="change_log",
    landed_as="change_log",
    envelope=_TIMESTAMPED_ENVELOPE,
    readers={
        "objectclas": text,
        "objectid": parse_identifier,
        "changenr": parse_identifier,
        "tabname": text,
        "tabkey": text,
        "fname": text,
        "username": text,
        "udate": day,
        "utime": text,
        "tcode": text,
        "chngind": text,
        "value_new": text,
        "value_old": text,
    },
    key=("objectclas", "objectid", "changenr", "tabname", "tabkey", "fname"),
    document="changenr",
    watermark_column="udate",
)

DOC_FLOW = Source(
    name="doc_flow",
    landed_as="doc_flow",
    envelope={},
    readers={
        "vbelv": parse_identifier,
        "posnv": parse_identifier,
        "vbeln": parse_identifier,
        "posnn": parse_identifier,
        "vbtyp_n": text,
        "erdat": day,
    },
)

DOC_PARTNERS = Source(
    name="doc_partners",
    landed_as="doc_partners",
    envelope={},
    readers={
        "vbeln": parse_identifier,
        "posnr": text,
        "parvw": text,
        "parnr": parse_identifier,
        "kunnr": parse_identifier,
    },
)

BRAND_RULES = Source(
    name="brand_rules",
    landed_as="brand_rules",
    envelope={},
    readers={
        "brand": text,
        "rule_type": text,
        "rule_field": text,
        "rule_operator": text,
        "rule_value": text,
        "item_category": text,
        "description": text,
    },
)

_CODE_LIST_READERS = {"code": text, "code_value": text, "description": text}
VEHICLE_STATES = Source(
    "vehicle_state", "config_codes", {}, _CODE_LIST_READERS, config_name="vehicle_state"
)
PLANTS = Source("plant", "config_codes", {}, _CODE_LIST_READERS, config_name="plant")
POSTING_STATUSES = Source(
    "posting_status",
    "config_codes",
    {},
    _CODE_LIST_READERS,
    config_name="posting_status",
)
COMPANY_VALUES = Source(
    "company", "config_codes", {}, _CODE_LIST_READERS, config_name="company"
)
LOST_SALE_REASONS = Source(
    "lost_sale_reason",
    "config_codes",
    {},
    _CODE_LIST_READERS,
    config_name="lost_sale_reason",
)

CONFIG_SOURCES = (BRAND_RULES, VEHICLE_STATES, PLANTS)
OPTIONAL_CONFIG_SOURCES = (POSTING_STATUSES, COMPANY_VALUES, LOST_SALE_REASONS)
MASTER_SOURCES = (CUSTOMER, SELLER, MATERIAL, EQUIPMENT)
TRANSACTION_SOURCES = (SALES_ORDER, BILLING, RECEIVABLE)
INCREMENTAL_SOURCES = (*TRANSACTION_SOURCES, CHANGE_LOG)
ERP_TABLES = (*MASTER_SOURCES, *INCREMENTAL_SOURCES, DOC_FLOW, DOC_PARTNERS)
