"""Conform landed extracts from the ERP views' field names and types to the bronze schema."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.extraction import views
from dealerlake.operators.cleaning import add_audit_columns, conform_to_schema
from dealerlake.settings import RunSettings
from dealerlake.sources import catalog
from dealerlake.sources.catalog import Source
from dealerlake.sources.database import PULLED_SINCE
from dealerlake.sources.folders import overwrite_folder
from dealerlake.sources.landing import RawTables

# Per-source mapping of ERP view fields to bronze columns.
VIEW_FIELDS = {
    catalog.CUSTOMER: {
        "CustomerNumber": "customer_number",
        "Name1": "name1",
        "Name2": "name2",
        "Street": "street",
        "City": "city",
        "Region": "region",
        "PostalCode": "postal_code",
        "Country": "country",
        "Phone": "tel_number",
        "Email": "email",
        "TaxNumber1": "stcd1",
        "TaxNumber2": "stcd2",
        "DeletionFlag": "loevm",
        "CreatedDate": "erdat",
    },
    catalog.SELLER: {
        "SellerID": "seller_id",
        "SellerName": "seller_name",
        "Document": "document",
        "Phone": "phone",
        "Email": "email",
        "CreatedDate": "erdat",
    },
    catalog.MATERIAL: {
        "Material": "matnr",
        "MaterialType": "mtart",
        "MaterialGroup": "matkl",
        "Division": "spart",
        "BaseUOM": "meins",
        "Manufacturer": "mfrnr",
        "MaterialDescription": "maktx",
        "Language": "spras",
        "Plant": "werks",
        "CreatedDate": "ersda",
    },
    catalog.EQUIPMENT: {
        "EquipmentNumber": "equnr",
        "EquipmentDescription": "eqktx",
        "SerialNumber": "sernr",
        "Material": "matnr",
        "Batch": "charge",
        "Plant": "swerk",
        "CreatedDate": "erdat",
    },
    catalog.SALES_ORDER: {
        "SalesOrder": "vbeln",
        "SalesOrderItem": "posnr",
        "OrderType": "auart",
        "SalesOrg": "vkorg",
        "DistChannel": "vtweg",
        "Division": "spart",
        "SoldToParty": "kunnr",
        "Material": "matnr",
        "ItemDescription": "arktx",
        "OrderQty": "kwmeng",
        "SalesUnit": "vrkme",
        "NetValueItem": "netwr",
        "Currency": "waerk",
        "OrderDate": "audat",
        "RejectionReason": "abgru",
        "Plant": "werks",
        "SellerPartner": "parnr",
        "CreatedDate": "erdat",
    },
    catalog.BILLING: {
        "BillingDocument": "vbeln",
        "BillingItem": "posnr",
        "BillingType": "fkart",
        "BillingDate": "fkdat",
        "SalesOrg": "vkorg",
        "DistChannel": "vtweg",
        "Division": "spart",
        "SoldToParty": "kunag",
        "Payer": "kunrg",
        "NetValueHeader": "netwr_h",
        "Currency": "waerk",
        "CompanyCode": "bukrs",
        "SDDocCategory": "vbtyp",
        "BillingStatus": "rfbsk",
        "CancelledFlag": "fksto",
        "CancelledBilling": "sfakn",
        "Material": "matnr",
        "ItemDescription": "arktx",
        "BilledQty": "fkimg",
        "SalesUnit": "vrkme",
        "NetValueItem": "netwr_i",
        "TaxAmount": "mwsbp",
        "Plant": "werks",
        "MaterialGroup": "matkl",
        "ItemCategory": "pstyv",
        "SalesOrder": "aubel",
        "SalesOrderItem": "aupos",
        "Batch": "charg",
        "SellerPartner": "parnr",
        "CreatedDate": "erdat",
    },
    catalog.RECEIVABLE: {
        "CompanyCode": "bukrs",
        "Customer": "kunnr",
        "AccountingDoc": "belnr",
        "FiscalYear": "gjahr",
        "LineItem": "buzei",
        "PostingDate": "budat",
        "DocumentDate": "bldat",
        "BaselinePayDate": "zfbdt",
        "AmountLocalCurrency": "dmbtr",
        "DebitCredit": "shkzg",
        "Currency": "waers",
        "ClearingDoc": "augbl",
        "ClearingDate": "augdt",
        "BillingDocument": "vbeln",
    },
}

# Built-in extracts. Each field maps to the bronze column named after its ERP column, unless overridden here.
_BUILTIN_EXTRACTS = {
    catalog.CUSTOMER: (
        views.CUSTOMER_FIELDS,
        {
            "customer_id": "customer_number",
            "email": "email",
            "address_region": None,
            "address_country": None,
        },
    ),
    catalog.SELLER: (views.SELLER_FIELDS, {"created_date": "erdat"}),
    catalog.MATERIAL: (views.MATERIAL_FIELDS, {}),
    catalog.EQUIPMENT: (views.EQUIPMENT_FIELDS, {}),
    catalog.SALES_ORDER: (views.ORDER_FIELDS, {"net_value_header": None}),
    catalog.BILLING: (
        views.BILLING_FIELDS,
        {"net_value_header": "netwr_h", "net_value_item": "netwr_i"},
    ),
    catalog.RECEIVABLE: (views.RECEIVABLE_FIELDS, {}),
    catalog.CHANGE_LOG: (views.CHANGE_FIELDS, {}),
}

# Metadata fields that an extractor may add to any view.
ENVELOPE_FIELDS = {"RecordNumber": "seq", "ChangeMode": "change_mode"}


def conform_extract(
    extract_df: DataFrame,
    mapping: Mapping[str, str],
    columns: Sequence[str],
    source: str,
    loaded_at: datetime,
) -> DataFrame:
    """Conform a typed extract to the all-string bronze ``columns`` using ``mapping``, and add audit columns."""
    return add_audit_columns(
        conform_to_schema(extract_df, mapping, columns), source, loaded_at
    )


def bronze_mapping(source: Source, fields: Iterable[str]) -> dict[str, str]:
    """Map extract fields to bronze columns case-insensitively, omitting unmatched fields.

    Fields may use ERP view names, built-in extract names or bronze column names.
    """
    builtin_fields, overrides = _BUILTIN_EXTRACTS.get(source, ({}, {}))
    columns = ("seq", *source.readers)
    lookup = {
        field: column_ref.partition(".")[2]
        for field, column_ref in builtin_fields.items()
    } | overrides
    lookup |= {
        field.lower(): column
        for field, column in (ENVELOPE_FIELDS | VIEW_FIELDS.get(source, {})).items()
    }
    lookup |= {column: column for column in columns}
    return {
        field: lookup[field.lower()]
        for field in fields
        if lookup.get(field.lower()) in columns
    }


def view_folder(landing_folder: str, source: Source) -> str:
    """Return the landing path for a source's view."""
    return f"{landing_folder.rstrip('/')}/{source.name}"


@dataclass(frozen=True)
class LandedViews(RawTables):
    """Landing zone for runs, with one Parquet subfolder per source, written by ``Database.land`` or from an extract."""

    spark: SparkSession
    folder: str
    settings: RunSettings

    def land(self, source: Source, extract_df: DataFrame) -> DataFrame:
        """Overwrite the source's files with an extract and return the landed data."""
        return overwrite_folder(
            extract_df, view_folder(self.folder, source), "parquet"
        ).rows

    def is_complete(self, source: Source) -> bool:
        """Return whether the landed view is a full snapshot rather than an incremental pull from its watermark."""
        return (
            PULLED_SINCE
            not in self.spark.read.parquet(view_folder(self.folder, source)).columns
        )

    def read(self, source: Source) -> DataFrame:
        """Read the source and conform it to its declared schema.

        Some missing fields get defaults. Without record numbers, ``seq`` is derived from the load time, so
        later extracts take precedence. Within an extract, a cleared ledger line supersedes its open version.
        The text language defaults to the run's language, and the order date to the creation date.
        """
        extract_df = self.spark.read.parquet(view_folder(self.folder, source))
        mapping = bronze_mapping(source, extract_df.columns)
        columns = [
            column
            for column in (*source.envelope, *source.readers)
            if column != "extracted_at"
        ]

        is_cleared = (
            f"{source.value('augbl')} <> ''"
            if source is catalog.RECEIVABLE
            else "false"
        )
        defaults = {
            "seq": F.unix_micros(F.lit(self.settings.loaded_at))
            + F.expr(f"int({is_cleared})"),
            "spras": F.lit(self.settings.language),
            "audat": F.col("erdat"),
        }
        missing_columns = set(columns) - set(mapping.values())
        df = conform_to_schema(extract_df, mapping, columns).withColumns(
            {
                column: default
                for column, default in defaults.items()
                if column in missing_columns
            }
        )
        return (
            df.withColumn("seq", F.col("seq").cast("bigint"))
            if "seq" in columns
            else df
        )
