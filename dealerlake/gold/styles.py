"""Feed formatting styles. There are two because the partner's written spec and sample payloads disagree."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from dealerlake.functions.formatting import (
    format_date,
    format_date_with_time,
    format_trimmed_decimal,
    format_two_decimals,
    zero_pad,
)
from dealerlake.functions.statuses import invoice_status_label

Formatter = Callable[[str], str]


@dataclass(frozen=True)
class FeedStyle:
    """Formatting options for the fields that differ between the spec and the sample payloads.

    Attributes:
        business_day: Formats issue, billing, due and payment dates. Creation and load timestamps always include a time.
        quantity: Formats ordered and billed quantities.
        item_number: Formats an item's line number within its document.
        item_status: Formats the ``status`` of an invoice item.
        has_fiscal_code: Whether invoice items include ``itemCfop``, which is always empty.
    """

    business_day: Formatter
    quantity: Formatter
    item_number: Formatter = str
    item_status: Formatter = str
    has_fiscal_code: bool = False


STYLES = {
    "written": FeedStyle(
        business_day=format_date_with_time, quantity=format_two_decimals
    ),
    "example": FeedStyle(
        business_day=format_date,
        quantity=format_trimmed_decimal,
        item_number=partial(zero_pad, width=6),
        item_status=invoice_status_label,
        has_fiscal_code=True,
    ),
}
