"""Definitions of the seven silver entities, with their sources and transforms."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from dealerlake.operators.spreading import RangePartitioner
from dealerlake.settings import SAMPLE_SETTINGS, RunSettings
from dealerlake.silver import shapes
from dealerlake.sources import catalog
from dealerlake.sources.catalog import Source
from dealerlake.sources.landing import Landing, RawTables

Transform = Callable[[DataFrame, "Silver"], DataFrame]


@dataclass(frozen=True, eq=False)
class Entity:
    """Definition of a silver table.

    Attributes:
        source: The source table, which also provides the entity's name.
        key: The primary key columns.
        shape: Transforms the latest source records into entity rows.
        own_columns: Selects only the columns that require no lookups. Set when the entity depends on other tables.
        may_be_blank: Key columns that are allowed to be blank.
        document: The document number column, for tables that are merged rather than overwritten.
        restate: Computes ``status_columns``, which can change independently of the record. ``shape`` leaves them null.
        status_columns: ``status`` and the columns that change with it.
    """

    source: Source
    key: tuple[str, ...]
    shape: Transform
    own_columns: Transform | None = None
    may_be_blank: tuple[str, ...] = ()
    document: str | None = None
    restate: Transform | None = None
    status_columns: tuple[str, ...] = ("status",)

    @property
    def table_name(self) -> str:
        """The table name used in reports."""
        return f"silver_{self.source.name}"

    def documents_in(self, raw_df: DataFrame) -> DataFrame:
        """Select each keyed raw row's document number, so a merge can find affected partitions without a shuffle."""
        return self.source.keyed(raw_df).selectExpr(
            f"{self.source.value(self.source.document)} AS {self.document}"
        )


class Silver:
    """Silver entities as lazy plans over raw tables. Nothing is persisted, so Spark reads only what is used."""

    def __init__(self, raw: RawTables, settings: RunSettings) -> None:
        self.raw = raw
        self.settings = settings
        self._plans: dict[Entity, DataFrame] = {}

    @classmethod
    def of_sample(cls, spark: SparkSession, landing_dir: str) -> Self:
        """Create an instance over a landing directory, using the sample dealer's settings."""
        return cls(Landing(spark, landing_dir), SAMPLE_SETTINGS)

    def read(self, entity: Entity) -> DataFrame:
        """Return the entity's current rows."""
        if entity not in self._plans:
            self._plans[entity] = filter_not_deleted(
                self.versions(entity, self.raw.read(entity.source))
            ).drop("seq")
        return self._plans[entity]

    def read_own(self, entity: Entity) -> DataFrame:
        """Return the entity's current rows without lookups, for callers that need no brand, model or status."""
        if entity.own_columns is None:
            return self.read(entity)
        return entity.own_columns(self.raw.current(entity.source), self)

    def versions(
        self, entity: Entity, raw_df: DataFrame, spread: RangePartitioner | None = None
    ) -> DataFrame:
        """Return the latest version of each record in ``raw_df``, with its ``seq`` and ``_deleted`` flag."""
        transformed_df = self.shaped(entity, raw_df, spread)
        return (
            entity.restate(transformed_df, self) if entity.restate else transformed_df
        )

    def shaped(
        self, entity: Entity, raw_df: DataFrame, spread: RangePartitioner | None = None
    ) -> DataFrame:
        """Transform the latest version of each record, without computing the status columns."""
        source = entity.source
        latest_df = (
            source.typed(raw_df)
            if self.raw.holds_one_version(source)
            else source.newest(raw_df, spread)
        )
        return entity.shape(
            latest_df.selectExpr("*", f"{source.is_deletion} AS _deleted"), self
        )


def filter_not_deleted(versions_df: DataFrame) -> DataFrame:
    """Filter out tombstones and drop the ``_deleted`` flag."""
    return versions_df.where("NOT _deleted").drop("_deleted")


CUSTOMER = Entity(
    catalog.CUSTOMER,
    key=("customer_id",),
    shape=lambda df, silver: shapes.transform_customers(df, silver.settings),
)

SELLER = Entity(
    catalog.SELLER,
    key=("seller_id",),
    shape=lambda df, silver: shapes.transform_sellers(df, silver.settings),
)

MATERIAL = Entity(
    catalog.MATERIAL,
    key=("material_id", "plant"),
    may_be_blank=("plant",),
    shape=lambda df, silver: shapes.transform_materials(
        df, silver.raw.typed(catalog.BRAND_RULES), silver.settings
    ),
    own_columns=lambda df, silver: shapes.select_material_columns(
        shapes.filter_by_language(df, silver.settings)
    ),
)

EQUIPMENT = Entity(
    catalog.EQUIPMENT,
    key=("equipment_id",),
    shape=lambda df, silver: shapes.transform_equipment(
        df,
        silver.read_own(MATERIAL),
        silver.raw.typed(catalog.VEHICLE_STATES),
        silver.settings,
    ),
    own_columns=lambda df, silver: shapes.select_equipment_columns(df),
)

SALES_ORDER = Entity(
    catalog.SALES_ORDER,
    key=shapes.ORDER_KEY,
    document="order_id",
    shape=lambda df, silver: shapes.transform_orders(df, silver.settings),
    own_columns=lambda df, silver: shapes.select_order_columns(df),
    restate=lambda df, silver: shapes.with_order_status(
        df, silver.raw.typed(catalog.DOC_FLOW), silver.settings
    ),
)

BILLING = Entity(
    catalog.BILLING,
    key=("billing_id", "billing_item"),
    document="billing_id",
    shape=lambda df, silver: shapes.transform_billing(df, silver.settings),
)

RECEIVABLE = Entity(
    catalog.RECEIVABLE,
    key=("company_code", "customer_id", "doc_number", "fiscal_year", "line_item"),
    document="doc_number",
    shape=lambda df, silver: shapes.transform_receivables(df, silver.settings),
    restate=lambda df, silver: shapes.with_receivable_status(df, silver.settings),
    status_columns=("status", "is_overdue"),
)

MASTER_ENTITIES = (CUSTOMER, SELLER, MATERIAL, EQUIPMENT)
TRANSACTION_ENTITIES = (SALES_ORDER, BILLING, RECEIVABLE)
