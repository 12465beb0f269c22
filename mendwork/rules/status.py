"""Match a record's concatenated status codes against rule tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from mendwork.functions.logic import all_true, any_true, first_match, flag
from mendwork.functions.text import ascii_upper


def status_matches(
    status: Column,
    all_of: Sequence[str] = (),
    any_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> Column:
    """Check a status string for required and excluded codes; null if the string is null.

    Codes match as substrings, so PH also matches APHS.
    """
    conditions = [status.contains(code) for code in all_of]
    if any_of:
        conditions.append(any_true(status.contains(code) for code in any_of))
    return all_true([*conditions, *(~status.contains(code) for code in none_of)])


@dataclass(frozen=True)
class Rule:
    """Required and excluded status codes, with an optional condition on work order presence."""

    all_of: Sequence[str] = ()
    any_of: Sequence[str] = ()
    none_of: Sequence[str] = ()
    with_order: bool | None = None


class Status:
    """The inputs to rule evaluation: a record's status string and whether it has a work order.

    Either may be null, in which case a rule that depends on it does not match.
    """

    def __init__(
        self, text: Column, has_order: Column, ignore_case: bool = False
    ) -> None:
        self.text = text
        self._codes = ascii_upper(text) if ignore_case else text
        self._has_order = has_order

    def meets(self, rule: Rule) -> Column:
        """Return whether the record matches the rule."""
        matches = status_matches(self._codes, rule.all_of, rule.any_of, rule.none_of)
        if rule.with_order is None:
            return matches
        return matches & (self._has_order if rule.with_order else ~self._has_order)

    def label(self, rules: Mapping[str, Rule], default: str | None = None) -> Column:
        """Return the label of the first matching rule, or `default` if none matches."""
        return first_match(
            [(self.meets(rule), label) for label, rule in rules.items()], default
        )

    def flags(self, rules: Mapping[str, Rule]) -> dict[str, Column]:
        """Return a 0/1 flag column for each named rule."""
        return {name: flag(self.meets(rule)) for name, rule in rules.items()}
