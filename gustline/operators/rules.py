"""Row validation against an ordered list of rules."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import array, concat_ws, split, when


class Rule(NamedTuple):
    """An error code and its failure condition. A row passes if the condition is false or null."""

    code: str
    broken_if: Column


def split_waived_rules(
    rules: Sequence[Rule], waived_codes: Collection[str]
) -> tuple[list[Rule], list[Rule]]:
    """Split rules into (enforced, waived) lists. Raise `ValueError` for unknown codes."""
    if unknown_codes := set(waived_codes) - {rule.code for rule in rules}:
        raise ValueError(
            f"not among the rules that can be waived: {', '.join(sorted(unknown_codes))}"
        )
    enforced_rules = [rule for rule in rules if rule.code not in waived_codes]
    return enforced_rules, [rule for rule in rules if rule.code in waived_codes]


def failed_rule_codes(rules: Sequence[Rule]) -> Column:
    """Return the comma-separated codes of all failed rules, in rule order. Empty for a valid row.

    Unlike filtering an array, string concatenation keeps validation within whole-stage codegen.
    """
    return concat_ws(",", *(when(rule.broken_if, rule.code) for rule in rules))


def split_codes(codes: Column) -> Column:
    """Split comma-separated error codes into an array."""
    return when(codes == "", array().cast("array<string>")).otherwise(split(codes, ","))
