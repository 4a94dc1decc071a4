"""Column expressions that map values to category labels."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from cupel.functions.columns import ColumnOrName, as_column


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first)).otherwise(
        otherwise
    )


@dataclass(frozen=True)
class Bands:
    """Labelled ranges for binning a numeric column.

    `limits` maps each label to its upper bound, in ascending order. Values beyond the last bound
    and nulls get the `last` label. Upper bounds are exclusive unless `inclusive` is set.
    """

    limits: Mapping[str, float]
    last: str
    inclusive: bool = False

    @property
    def labels(self) -> list[str]:
        return [*self.limits, self.last]

    def of(self, value: ColumnOrName) -> Column:
        value = as_column(value)
        cases = [
            (value <= limit if self.inclusive else value < limit, label)
            for label, limit in self.limits.items()
        ]
        return first_match(cases, self.last)


def display_name(code: ColumnOrName, names: Mapping[str, str]) -> Column:
    """Look up `code` in a small mapping, falling back to the code itself."""
    code = as_column(code)
    if not names:
        return code
    lookup = F.map_from_arrays(F.lit(list(names)), F.lit(list(names.values())))
    return F.coalesce(F.try_element_at(lookup, code), code)
