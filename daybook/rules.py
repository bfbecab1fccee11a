"""Business constants: the accounts, sites and codes used by the daily processing rules."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Any

# Stock location codes used in the ledger.
IPS = "IPS"
ING = "ING"
DAMAGE = "DAMAGE"

# Document classes: sales order, credit note and review copy.
SALE = "SL"
CREDIT = "CR"
REVIEW_COPY = "RV"

# Order type for credited lines.
RETURN = "Return"


@dataclass(frozen=True)
class Rules:
    """Site-specific business rule configuration. All string comparisons are exact."""

    # Order lines excluded from posting.
    placeholder_isbns: tuple[str, ...] = ("0", "")
    excluded_accounts: tuple[str, ...] = ("000799074", "000647955")
    excluded_isbn_prefixes: tuple[str, ...] = ("97814629",)
    adjustment_prefixes: tuple[str, ...] = ("S", "R")

    # The account that bills on behalf of others; its lines are posted to the ship-to account.
    pass_through_account: str = "000808073"

    # Return reason codes for damaged and resalable stock.
    damage_return_codes: tuple[str, ...] = (
        "20",
        "50",
        "2001",
        "2002",
        "2008",
        "2009",
        "2020",
        "2501",
        "2509",
        "3501",
        "3509",
        "3520",
    )
    resalable_return_codes: tuple[str, ...] = ("2018", "3508")

    # Shipping site code for the IPS warehouse in the order feed.
    ips_shipping_site: str = "HH"

    # Values assigned to posted lines.
    first_order_id: int = 6300
    invoice_suffix: str = "I"
    sale_batch_prefix: str = "TRANSFILE_"
    review_batch_prefix: str = "TRANSFILEREV_"

    # Site codes in the movement feed. All other sites map to the ING warehouse.
    ips_site_prefix: str = "631760"
    damage_site: str = "6318681"

    # Activity codes that decide whether and where a movement is routed. "??" is a literal code.
    ignored_activities: tuple[str, ...] = ("SS", "IM", "RT")
    from_damage_activities: tuple[str, ...] = ("??", "HS", "HD")
    to_damage_activities: tuple[str, ...] = ("DT",)
    to_ing_activities: tuple[str, ...] = ("TC", "TD", "TE", "TN", "TH")

    # Activity codes included in the movement reports.
    cycle_count_activities: tuple[str, ...] = ("CC",)
    on_hand_activities: tuple[str, ...] = ("OH", "KA", "KW")
    rr_activities: tuple[str, ...] = ("RR",)
    ti_activities: tuple[str, ...] = ("TI",)

    # Transfers: which source locations are exported and how the purchase order is named.
    # The run date defaults to the day after each business date.
    exported_location_prefix: str = "I"
    transfer_po_prefix: str = "IPS_TRANS_"
    run_date: date | None = None

    # The site and states included in the stock extracts.
    main_site: str = "631760X"
    locked_state: str = "QH"
    in_process_state: str = "OP"

    @property
    def return_codes(self) -> tuple[str, ...]:
        return self.damage_return_codes + self.resalable_return_codes

    @property
    def adjustment_activities(self) -> tuple[str, ...]:
        return self.cycle_count_activities + self.on_hand_activities

    @property
    def known_activities(self) -> tuple[str, ...]:
        routed = (
            self.from_damage_activities
            + self.to_damage_activities
            + self.to_ing_activities
        )
        reported = self.adjustment_activities + self.rr_activities + self.ti_activities
        return self.ignored_activities + routed + reported

    @property
    def held_states(self) -> tuple[str, ...]:
        return (self.locked_state, self.in_process_state)

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> Rules:
        """Override the defaults with values read from JSON. Unknown keys raise an error."""
        overrides = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
        if isinstance(overrides.get("run_date"), str):
            overrides["run_date"] = date.fromisoformat(overrides["run_date"])
        return cls(**overrides)


DEFAULT_RULES = Rules()
