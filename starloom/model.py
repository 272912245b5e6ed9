"""Declarative description of a star schema load.

The rule objects are frozen dataclasses; the operators read column names,
defaults and bounds from them, so the same functions conform any fact table
to any set of lookup dimensions.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

#: Stored beside a fact row: its values of foreign keys that were set to the default.
UNMATCHED = "unmatched"


@dataclass(frozen=True)
class LookupSource:
    """A lookup table that becomes one rule dimension.

    ``table`` names the source table, ``key`` its primary-key column and
    ``label`` / ``extra`` the descriptive columns reported with it.
    """

    table: str
    key: str
    label: str | None = None
    extra: str | None = None


@dataclass(frozen=True)
class ForeignKey:
    """A fact column checked and repaired against a dimension's keys.

    ``integer`` marks keys compared as integers: the fact column is an int
    and the dimension key is read leniently as one; the output key is the
    integer in plain decimal.  Otherwise strings match exactly.
    """

    rule: str
    source: str
    output: str
    default: str
    integer: bool = False

    @property
    def status(self) -> str:
        return f"{self.rule}_status"


@dataclass(frozen=True)
class DateRule:
    """A day-number column converted to a date.

    Valid day numbers lie in ``[0, upper]``.  With ``month_fallback`` the
    first day of the reporting period replaces a missing or invalid day;
    otherwise the date is NULL.
    """

    rule: str
    source: str
    output: str
    upper: int
    month_fallback: bool

    @property
    def status(self) -> str:
        return f"{self.rule}_status"


@dataclass(frozen=True)
class StarSchema:
    """Everything the load needs to know about one fact table."""

    # Typed fact columns, in order, as (name, Spark SQL type).
    fact_columns: tuple[tuple[str, str], ...]
    primary_key: str
    batch_column: str
    keys: tuple[ForeignKey, ...]
    dates: tuple[DateRule, ...]
    # Reporting period columns; also the fact's partition columns.
    period: tuple[str, str]
    # Layout of the written fact, in order.
    output_columns: tuple[str, ...]
    # Rule name -> lookup source; a rule absent here is built by a merge.
    lookups: dict[str, LookupSource] = field(default_factory=dict)

    @property
    def typed_names(self) -> list[str]:
        return [n for n, _ in self.fact_columns]

    @property
    def typed_types(self) -> dict[str, str]:
        return dict(self.fact_columns)

    @property
    def rules(self) -> list[str]:
        return [k.rule for k in self.keys] + [d.rule for d in self.dates]

    def key(self, rule: str) -> ForeignKey:
        for k in self.keys:
            if k.rule == rule:
                return k
        raise KeyError(rule)

    def date(self, rule: str) -> DateRule:
        for d in self.dates:
            if d.rule == rule:
                return d
        raise KeyError(rule)

    def output_schema_ddl(self, with_batch: bool = False) -> str:
        types = self.output_types()
        cols = list(self.output_columns) + ([self.batch_column] if with_batch else [])
        return ", ".join(f"`{c}` {types[c]}" for c in cols)

    @property
    def stored_columns(self) -> list[str]:
        """Columns of a stored fact row: the output, the batch, and the key values that no dimension had."""
        return [*self.output_columns, self.batch_column, UNMATCHED]

    def stored_schema_ddl(self) -> str:
        unmatched = ", ".join(f"`{k.output}`: string" for k in self.keys)
        return f"{self.output_schema_ddl(with_batch=True)}, {UNMATCHED} struct<{unmatched}>"

    def with_columns(self, **types: str) -> StarSchema:
        """The same schema with further source columns kept in the fact, by their Spark SQL types."""
        return replace(
            self,
            fact_columns=(*self.fact_columns, *types.items()),
            output_columns=(*self.output_columns, *types),
        )

    def output_types(self) -> dict[str, str]:
        types = dict(self.fact_columns)
        for k in self.keys:
            types[k.output] = "string"
        for d in self.dates:
            types[d.output] = "date"
        return types
