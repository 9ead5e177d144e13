"""Expressions for parsing the ERP's composite ids, labels, counts and bin addresses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    contains,
    instr,
    isnull,
    lit,
    substr,
    substring_index,
    trim,
    upper,
    when,
)

# Values stored by the warehouse application: the placeholder for a line with no bin assigned,
# and the two statuses of a queued item.
UNASSIGNED_BIN = "a calcular"
STATUS_NOT_STARTED = "Reposição não Iniciada"
STATUS_SHELVED = "Reposto"

# Separators within composite ids (1||ABC), labels (5 - 28 DIAS) and addresses (R2-04-03).
ID_SEPARATOR = "||"
LABEL_SEPARATOR = " -"
ADDRESS_SEPARATOR = "-"


def extract_epc_serial(epc_id: Column | str) -> Column:
    """Extract the chip serial after the first separator, or null if there is no separator."""
    separator_pos = instr(epc_id, ID_SEPARATOR)
    return when(separator_pos > 0, substr(epc_id, separator_pos + len(ID_SEPARATOR)))


def extract_label_code(label: Column | str) -> Column:
    """Extract a label's code prefix, or the whole label if there is no separator."""
    return substring_index(label, LABEL_SEPARATOR, 1)


def company_key(company: int, code: Column | str) -> Column:
    """Build a composite id from a company and a code. Returns null if the code is null."""
    return concat(lit(f"{company}{ID_SEPARATOR}"), code)


def piece_count(pieces: Column | str) -> Column:
    """Parse a booked count as a long, or null unless it is one to nine digits after trimming."""
    digits = trim(pieces)
    return when(digits.rlike(r"\A[0-9]{1,9}\z"), digits.try_cast("long"))


def is_shelf_address(bin_name: Column | str) -> Column:
    """Check whether a bin is a shelf address rather than the dock, a blank or a placeholder."""
    return contains(bin_name, lit(ADDRESS_SEPARATOR))


def normalize_address(bin_name: Column | str) -> Column:
    """Trim and uppercase a bin name to match the format on its label."""
    return upper(trim(bin_name))


def extract_aisle(bin_name: Column | str) -> Column:
    """Extract the aisle from an aisle-module-level address."""
    return substring_index(bin_name, ADDRESS_SEPARATOR, 1)


def queue_status(user_name: Column | str) -> Column:
    """Derive a queued item's status: shelved if a user is assigned, otherwise not started."""
    return when(isnull(user_name), STATUS_NOT_STARTED).otherwise(STATUS_SHELVED)
