"""Loan outcome expressions: status flags, profit and loss."""

from collections.abc import Iterable

from loanloom.functions.money import net_amount
from loanloom.functions.text import literal
from loanloom.rules import STANDARD_RULES, Rules

RECEIPT_COLUMNS = (
    "total_rec_prncp",
    "total_rec_int",
    "total_rec_late_fee",
    "recoveries",
)
UNPAID_PRINCIPAL = net_amount(["funded_amnt"], "total_rec_prncp")


def _status_matches(
    status: str, phrases: Iterable[str], exact_statuses: Iterable[str]
) -> str:
    conditions = [f"contains({status}, {literal(phrase)})" for phrase in phrases]
    conditions += [f"{status} = {literal(name)}" for name in exact_statuses]
    return f"coalesce({' OR '.join(conditions)}, false)"


def is_default_status(status: str, rules: Rules = STANDARD_RULES) -> str:
    """Check whether a status indicates a default. Case-sensitive; never null."""
    return _status_matches(status, rules.default_phrases, rules.default_statuses)


def is_closed_status(status: str, rules: Rules = STANDARD_RULES) -> str:
    """Check whether a status is terminal (repaid or defaulted). A null status returns false."""
    phrases = rules.repaid_phrases + rules.default_phrases
    return _status_matches(status, phrases, rules.default_statuses)


def net_profit(is_closed: str) -> str:
    """Return total receipts minus the funded amount; null if the loan is open or an amount is null."""
    return f"if({is_closed}, {net_amount(RECEIPT_COLUMNS, 'funded_amnt')}, NULL)"


def gross_loss(is_default: str) -> str:
    """Return the unpaid principal of a defaulted loan before recoveries; null for other loans."""
    return f"if({is_default}, {UNPAID_PRINCIPAL}, NULL)"
