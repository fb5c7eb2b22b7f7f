"""Report profiles: the rules on which the chain's report layouts differ.

The four presets describe the variants of the drawer report in use:

``standard``  default; per-store receipt layouts.
``register``  matches the till's own totals and carries its control reading.
``basic``     the simple worker's report.
``gross``     the one-shot report: payouts from voucher totals, coupons kept
              in sales, rounding as stored.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Profile:
    name: str
    payout_column: str = "line_amt"          # or "pay_total": voucher total per line
    subtract_coupons: bool = True            # retail sales exclude coupon tenders
    negate_rounding: bool = True             # rounding shown as minus the stored discount
    payout_sign: int = -1                    # sign of the drawer payout measure
    total_payment_methods: tuple[str, ...] | None = None  # None: every method
    negate_refund_total: bool = False        # drawer refund amount shown positive
    all_cashiers_min: int = 2                # cashier sections before the summary shows
    hide_zero_net_cash: bool = True          # drop a Net Cash line of exactly zero
    counts_as_money: bool = False            # print counts as 2.00
    cashier_label: str = "CASHIER:   "
    summary_label: str = "SUMMARY:      ALL"
    rule_dashes: int = 14
    stamp_separator: str = "   at "
    tc1_homepage: bool = True                # STANDARD_TC1 overrides COMP_HOMEPAGE
    tax_number_key: str = "GST NUMBER"

    def with_(self, **changes) -> "Profile":
        return replace(self, **changes)


STANDARD = Profile("standard")

REGISTER = Profile(
    "register",
    payout_sign=1,
    total_payment_methods=("Cash", "Debit", "Credit"),
    negate_refund_total=True,
    hide_zero_net_cash=False,
    counts_as_money=True,
    cashier_label="CASHER:   ",
    stamp_separator=" ",
)

BASIC = Profile(
    "basic",
    hide_zero_net_cash=False,
    cashier_label="CASHER:   ",
    stamp_separator=" at ",
)

GROSS = Profile(
    "gross",
    payout_column="pay_total",
    subtract_coupons=False,
    negate_rounding=False,
    all_cashiers_min=1,
    hide_zero_net_cash=False,
    cashier_label="CASHER:      ",
    rule_dashes=8,
    stamp_separator=" at ",
    tc1_homepage=False,
    tax_number_key="GST_NUMBER",
)

PROFILES = {p.name: p for p in (STANDARD, REGISTER, BASIC, GROSS)}
