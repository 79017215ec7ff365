"""KPI policies.

``AS_WRITTEN`` reproduces the historical KPI rules exactly, including their
known defects; its figures are *not* financially sound and exist so that
results stay comparable with earlier reports:

* a discount label is "local" when, stripped of non-alphanumerics, it starts
  with ``local`` or contains ``LOCAL`` (case-sensitive);
* "local" money is always converted at the LKR rate;
* KPI 2 and KPI 3 leave local discounts out altogether;
* net revenue is ``sum(revenue) - sum(discount)`` with the discounts stored
  as negatives, so discounts *raise* net revenue;
* orders on days without a rate are dropped, even when they are in euro.

``CORRECTED`` converts each discount from the currency its label names (a
label containing ``local`` in any case means the shop's own), discounts are subtracted as absolute values, only rows
that actually need a missing rate are dropped and the text ``NaN`` is
treated as a missing category.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    name: str
    # Base currency used for "local" money; None means the shop's own currency.
    local_currency: str | None


AS_WRITTEN = Policy(
    name="as_written",
    local_currency="LKR",
)

CORRECTED = Policy(
    name="corrected",
    local_currency=None,
)

POLICIES = {p.name: p for p in (AS_WRITTEN, CORRECTED)}


def resolve(policy: Policy | str) -> Policy:
    if isinstance(policy, Policy):
        return policy
    try:
        return POLICIES[policy]
    except KeyError:
        raise ValueError(f"unknown policy {policy!r}; expected one of {sorted(POLICIES)}") from None
