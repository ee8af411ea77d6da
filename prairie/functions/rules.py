"""Field rules for provider-service claims, as boolean Column expressions.

Each rule answers "does this value pass?". NULL never passes: every rule is
wrapped in ``coalesce(..., false)`` so a missing field counts as a failure.
Patterns are anchored with ``\\A`` and ``\\z`` because ``$`` would also match
before a final line break.

===== ============= ====================================================
Rule  Column        Passes when
===== ============= ====================================================
R1    npi           one or more Unicode decimal digits, nothing else
R2    last_org_name one or more characters, none a Unicode decimal digit
R3    first_name    as R2; only checked when entity_code is exactly 'I'
R4    gender        upper-cased value is M or F; only checked for 'I'
R5    entity_code   exactly 'I' or 'O'
R6    state         upper-cased value is one of the 50 states, DC or PR
R7    provider_type ASCII letters, space, '_' and '-' only
R8    hcpcs_code    ASCII letters and digits only, any length
R9    charge amount optional '$', digits, optionally '.' and two digits
===== ============= ====================================================

R9 is an audit rule for money columns and is not part of R1-R8.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from prairie.functions.lookups import STATE_CODES_52

# Regular expressions of the pattern rules (Java syntax, full-string match).
NPI_PATTERN = r"\A\p{Nd}+\z"
NAME_PATTERN = r"\A\P{Nd}+\z"
PROVIDER_TYPE_PATTERN = r"\A[A-Za-z_ -]+\z"
HCPCS_PATTERN = r"\A[0-9A-Za-z]+\z"
AMOUNT_PATTERN = r"\A\$?[0-9]+(\.[0-9]{2})?\z"


def _passes(expr: Column) -> Column:
    return F.coalesce(expr, F.lit(False))


def _is_individual(entity_code: Column) -> Column:
    return F.coalesce(entity_code == F.lit("I"), F.lit(False))


def npi_ok(npi: Column) -> Column:
    return _passes(npi.rlike(NPI_PATTERN))


def name_ok(name: Column) -> Column:
    return _passes(name.rlike(NAME_PATTERN))


def gender_ok(gender: Column) -> Column:
    return _passes(F.upper(gender).isin("M", "F"))


def entity_code_ok(entity_code: Column) -> Column:
    return _passes(entity_code.isin("I", "O"))


def state_ok(state: Column) -> Column:
    return _passes(F.upper(state).isin(*STATE_CODES_52))


def provider_type_ok(provider_type: Column) -> Column:
    return _passes(provider_type.rlike(PROVIDER_TYPE_PATTERN))


def hcpcs_ok(code: Column) -> Column:
    return _passes(code.rlike(HCPCS_PATTERN))


def amount_ok(amount: Column) -> Column:
    return _passes(amount.rlike(AMOUNT_PATTERN))


def _r1(c: Callable[[str], Column]) -> Column:
    return ~npi_ok(c("npi"))


def _r2(c: Callable[[str], Column]) -> Column:
    return ~name_ok(c("last_org_name"))


def _r3(c: Callable[[str], Column]) -> Column:
    return _is_individual(c("entity_code")) & ~name_ok(c("first_name"))


def _r4(c: Callable[[str], Column]) -> Column:
    return _is_individual(c("entity_code")) & ~gender_ok(c("gender"))


def _r5(c: Callable[[str], Column]) -> Column:
    return ~entity_code_ok(c("entity_code"))


def _r6(c: Callable[[str], Column]) -> Column:
    return ~state_ok(c("state"))


def _r7(c: Callable[[str], Column]) -> Column:
    return ~provider_type_ok(c("provider_type"))


def _r8(c: Callable[[str], Column]) -> Column:
    return ~hcpcs_ok(c("hcpcs_code"))


# Rule name -> function of a column getter giving the rule's *failure* flag.
# Failure flags are never NULL.
CLAIM_RULES: dict[str, Callable[[Callable[[str], Column]], Column]] = {
    "R1": _r1,
    "R2": _r2,
    "R3": _r3,
    "R4": _r4,
    "R5": _r5,
    "R6": _r6,
    "R7": _r7,
    "R8": _r8,
}


def rule_failures(rules: dict | None = None,
                  column: Callable[[str], Column] = F.col) -> dict[str, Column]:
    """Failure flag of each rule, keyed by rule name, over columns from ``column``."""
    rules = CLAIM_RULES if rules is None else rules
    return {name: rule(column) for name, rule in rules.items()}


def failed_flag_name(rule: str) -> str:
    """Name of the flag column of a rule: 'R3' -> 'r3_failed'."""
    return f"{rule.lower()}_failed"
