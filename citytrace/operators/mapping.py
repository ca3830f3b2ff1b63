"""Rule-driven column mapping for table copies.

A rule names a target column and either a constant or a source column. A
constant always wins; a mapped source column has nulls replaced by -99; a
target with neither is null. All rules become one `select`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    target: str
    source: str | None = None
    constant: object | None = None
    type: str = "string"


def apply_mapping(df: DataFrame, rules: list[Rule], distinct: bool = True) -> DataFrame:
    cols = []
    for r in rules:
        if r.constant is not None:
            c = F.lit(r.constant).cast(r.type)
        elif r.source is not None:
            c = F.coalesce(F.col(r.source).cast(r.type), F.lit(-99).cast(r.type))
        else:
            c = F.lit(None).cast(r.type)
        cols.append(c.alias(r.target))
    out = df.select(*cols)
    return out.distinct() if distinct else out
