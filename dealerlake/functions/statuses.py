"""Business rules for document types and statuses. Each rule applies the first matching condition."""

from collections.abc import Iterable
from datetime import date

from dealerlake.functions.expressions import literal, is_in

# ERP document categories: invoice, credit memo, and the two categories treated as credits.
INVOICE_CATEGORY = "M"
CREDIT_MEMO_CATEGORY = "O"
CREDIT_CATEGORIES = ("O", "N")

# ERP debit/credit indicators.
DEBIT_SIDE, CREDIT_SIDE = "S", "H"

# The partner's codes and labels.
CREDIT, DEBIT = "0", "1"
INVOICE_CANCELLED = "0"
INVOICE_PENDING = "1"
INVOICE_COMPLETED = "2"
INVOICE_STATUS_LABELS = {"0": "Cancelada", "1": "Pendente", "2": "Concluída"}
ORDER_PENDING = "0"
ORDER_BILLED = "1"
ORDER_CANCELLED = "2"
ORDER_LOST = "3"
RECEIVABLE_OPEN = "Aberto"
RECEIVABLE_OVERDUE = "Atrasado"
RECEIVABLE_CLEARED = "Liquidado"


def _case_when(*rules: tuple[str, str], otherwise: str) -> str:
    branches = " ".join(
        f"WHEN {condition} THEN {literal(result)}" for condition, result in rules
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"


def invoice_type(category: str) -> str:
    """Classify credit memos and invoice reversals as credits, and all other documents as debits."""
    return _case_when((is_in(category, CREDIT_CATEGORIES), CREDIT), otherwise=DEBIT)


def invoice_status(
    cancelled: str,
    reversed_invoice_id: str,
    posting_status: str,
    completed_codes: Iterable[str],
    cancelled_codes: Iterable[str] = (),
) -> str:
    """Derive the invoice status from the posting status. Cancelled documents and reversals always map to cancelled."""
    return _case_when(
        (f"{cancelled} OR {reversed_invoice_id} <> ''", INVOICE_CANCELLED),
        (is_in(posting_status, cancelled_codes), INVOICE_CANCELLED),
        (is_in(posting_status, completed_codes), INVOICE_COMPLETED),
        otherwise=INVOICE_PENDING,
    )


def invoice_status_label(status: str) -> str:
    """Map an invoice status code to the partner's label."""
    rules = [
        (f"{status} = {literal(code)}", label)
        for code, label in INVOICE_STATUS_LABELS.items()
    ]
    return _case_when(*rules, otherwise="")


def order_status(rejected: str, billed: str, lost: str = "false") -> str:
    """Derive the order status by precedence: lost sale, other rejection, billed, then pending."""
    rules = (lost, ORDER_LOST), (rejected, ORDER_CANCELLED), (billed, ORDER_BILLED)
    return _case_when(*rules, otherwise=ORDER_PENDING)


def is_overdue(cleared: str, due_date: str, run_date: date) -> str:
    """Check whether a line is open and due strictly before the run date. A line without a due date is not overdue."""
    return f"(NOT {cleared} AND coalesce({due_date} < {literal(run_date)}, false))"


def receivable_status(cleared: str, overdue: str) -> str:
    """Derive the receivable status by precedence: cleared, overdue, then open."""
    return _case_when(
        (cleared, RECEIVABLE_CLEARED),
        (overdue, RECEIVABLE_OVERDUE),
        otherwise=RECEIVABLE_OPEN,
    )


def signed_ledger_amount(amount: str, debit_credit: str) -> str:
    """Return a ledger line's contribution to the customer balance, negating credits and treating nulls as zero."""
    return (
        f"coalesce(if({debit_credit} = {literal(CREDIT_SIDE)}, -{amount}, {amount}), 0)"
    )
