"""Building blocks for the plain-SQL statements of what the jobs compute.

Each job module keeps, beside its code, a SQL statement over the raw tables
(``purchases``, ``offer_history``, ``offers``, ``feature_lines``) that states
its result the slow, obvious way: one filtered aggregate per feature. The
tests run those statements on DuckDB and compare them with the Spark jobs.
The statements use exact decimals, so their sums do not depend on row order.
"""

from __future__ import annotations

import itertools

# Purchases joined to the offer history, with the date and amount text typed.
JOINED_CTE = r"""joined AS (
  SELECT p.id, p.chain, p.dept, p.category, p.company, p.brand, p.date, p.productsize,
         p.productmeasure, p.purchasequantity, p.purchaseamount, p.ingested_at,
         h.offer, h.offerdate, h.repeater,
         CASE WHEN regexp_full_match(trim(p.date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(trim(p.date) AS DATE) END AS day,
         TRY_CAST(h.offerdate AS DATE) AS offer_day,
         CASE WHEN regexp_full_match(trim(p.purchaseamount), '-?[0-9]+(\.[0-9]+)?')
              THEN CAST(trim(p.purchaseamount) AS DECIMAL(38, 18)) END AS amount
  FROM purchases p JOIN offer_history h ON p.id = h.shopperid
)"""


# The same, with the attributes of the shopper's offer from the catalogue.
JOINED_PER_OFFER_CTE = r"""WITH joined AS (
  SELECT p.id, p.category, p.company, p.brand, p.purchaseamount, p.purchasequantity,
         h.offer, o.category AS offer_category, o.company AS offer_company, o.brand AS offer_brand,
         CASE WHEN regexp_full_match(trim(p.date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(trim(p.date) AS DATE) END AS day,
         TRY_CAST(h.offerdate AS DATE) AS offer_day,
         CASE WHEN regexp_full_match(trim(p.purchaseamount), '-?[0-9]+(\.[0-9]+)?')
              THEN CAST(trim(p.purchaseamount) AS DECIMAL(38, 18)) END AS amount
  FROM purchases p JOIN offer_history h ON p.id = h.shopperid JOIN offers o ON h.offer = o.offer
)"""


def grid(groups: list[list[str]]) -> list[str]:
    """Conditions of every combination: at most one member per group, first group slowest."""
    out = []
    for picked in itertools.product(*[members + [None] for members in groups]):
        conds = [c for c in picked if c is not None]
        out.append(" AND ".join(f"({c})" for c in conds) if conds else "TRUE")
    return out


def powerset(filters: list[str]) -> list[str]:
    """Conditions of every subset; filter i is applied in combination j when bit i of j is 0."""
    out = []
    for j in range(2 ** len(filters)):
        conds = [f for i, f in enumerate(filters) if not (j >> i) & 1]
        out.append(" AND ".join(f"({c})" for c in conds) if conds else "TRUE")
    return out


def count_(cond: str, column: str = "purchaseamount") -> str:
    return f"COUNT({column}) FILTER (WHERE {cond})"


def exist_(cond: str, column: str = "purchaseamount") -> str:
    return f"CAST(COUNT({column}) FILTER (WHERE {cond}) > 0 AS INTEGER)"


def sum_(cond: str, column: str = "amount", fill: bool = True) -> str:
    expr = f"CAST(SUM({column}) FILTER (WHERE {cond}) AS DOUBLE)"
    return f"COALESCE({expr}, 0)" if fill else expr


def agg_(fn: str, cond: str, column: str = "amount", cast: str = "DOUBLE") -> str:
    return f"COALESCE(CAST({fn}({column}) FILTER (WHERE {cond}) AS {cast}), 0)"


def wide_select(exprs: list[str], id_col: str = "id", source: str = "joined") -> str:
    cols = ",\n  ".join(f"{e} AS feature_{i:05d}" for i, e in enumerate(exprs))
    return f"SELECT {id_col},\n  {cols}\nFROM {source}\nGROUP BY {id_col}"


def with_joined(body: str) -> str:
    return f"WITH {JOINED_CTE}\n{body}"


def long_select(exprs: list[str], id_col: str = "id", include_nulls: bool = False) -> str:
    """(id, feature, value) rows of the wide aggregate, every value as DOUBLE."""
    wide = wide_select([f"CAST({e} AS DOUBLE)" for e in exprs], id_col)
    names = ", ".join(f"feature_{i:05d}" for i in range(len(exprs)))
    nulls = "INCLUDE NULLS " if include_nulls else ""
    return with_joined(
        f", wide AS (\n{wide}\n)\nSELECT {id_col}, feature, value FROM wide UNPIVOT {nulls}(value FOR feature IN ({names}))"
    )
