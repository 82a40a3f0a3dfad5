"""Run configuration. Jobs never read the system clock, so every run is reproducible."""

from dataclasses import dataclass
from datetime import UTC, date, datetime


@dataclass(frozen=True)
class RunSettings:
    """Dates, company settings and feature flags for a single run.

    Attributes:
        run_date: The as-of date used to determine whether receivables are overdue.
        loaded_at: The load timestamp written to every layer. Feeds format it in its own time zone.
        company_tax_id: The dealer's tax id, exactly as the partner expects it.
        dealer_code: The dealer's code in the sales census.
        default_plant: Fallback used when a feed requires a plant and the record has none.
        brand: The brand reported in the item feed and the sales census.
        language: The ERP language key used to filter texts.
        default_country: Fallback for a blank customer country.
        completed_posting_codes: Posting statuses that mark an uncancelled invoice as complete.
        cancelled_posting_codes: Posting statuses that mark an invoice as cancelled.
        lost_sale_reasons: Rejection reasons that classify an order item as a lost sale rather than cancelled.
        drop_deleted_customers: Exclude customers marked for deletion from silver. This also excludes
            their invoices from the sales census.
        take_late_rows: Load everything that has landed since the last incremental load, including
            late-arriving rows dated before the watermark, such as the clearing of an old receivable.
        feed_style: ``"written"`` follows the partner's feed specification, ``"example"`` its sample payloads.
    """

    run_date: date
    loaded_at: datetime
    company_tax_id: str
    dealer_code: str
    default_plant: str
    brand: str
    language: str = "S"
    default_country: str = "CL"
    completed_posting_codes: tuple[str, ...] = ("C", "")
    cancelled_posting_codes: tuple[str, ...] = ()
    lost_sale_reasons: tuple[str, ...] = ()
    drop_deleted_customers: bool = False
    take_late_rows: bool = False
    feed_style: str = "written"

    def __post_init__(self) -> None:
        if self.loaded_at.tzinfo is None:
            raise ValueError(
                "loaded_at needs a time zone, or the stamp would depend on the machine"
            )


# Settings for the fictional dealer used by the predefined queries.
SAMPLE_SETTINGS = RunSettings(
    run_date=date(2025, 6, 30),
    loaded_at=datetime(2025, 6, 30, 6, tzinfo=UTC),
    company_tax_id="11222333-4",
    dealer_code="DEALER01",
    default_plant="1010",
    brand="ACME",
)

# Sample load history: each run reads the data that landed before its cutoff, and the last run reads everything.
PREVIOUS_CUTOFF = date(2025, 1, 1)
SAMPLE_CUTOFFS = (date(2024, 7, 1), PREVIOUS_CUTOFF, None)
