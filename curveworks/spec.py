"""What the curve job hard-codes, gathered in one frozen value.

A :class:`CurveSpec` names the core instruments, their display names, the
report template, the prices a complete row needs and the source label of
the context sheet. Every operator takes its settings from a spec, so a desk
with other instruments passes its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The six core instruments of a daily curve, in code-point order (which is
# also the priority order for coalescing metadata across instruments).
CORE_INSTRUMENTS = ("Brent", "Gasoline-RBOB", "NYH ULSD-Heating Oil", "USGC-HSFO", "USGC-ULSD", "WTI")

# Display-name overrides applied after upper-casing an instrument name.
DISPLAY_OVERRIDES = {
    "BRENT": "Brent",
    "GASOLINE-RBOB": "Gasoline-RBOB",
    "NYH ULSD-HEATING OIL": "NYH ULSD-Heating Oil",
    "USGC-HSFO": "USGC-HSFO (/bbl)",
}

# The current daily report template: ordered column headers.
DEFAULT_TEMPLATE = (
    "Lookup-Key", "Month", "Month Rank", "Brent", "Gasoline-RBOB", "NYH ULSD-Heating Oil",
    "USGC-HSFO (/bbl)", "USGC-ULSD", "WTI", "Updated Time Zone", "Collected Date",
    "Updated Date", "Updated Time", "USGC-HSFO",
)

# Columns whose emptiness marks a stored report row as incomplete.
CHECKED_PRICES = ("WTI", "USGC-ULSD", "USGC-HSFO")

# Label written as the source on every context sheet.
SOURCE_LABEL = "CME Group (Prior Settle)"

# Unit conversions: new column -> (per-barrel column, divisor).
PER_GALLON = {"USGC-HSFO": ("USGC-HSFO (/bbl)", 42.0)}

# Page columns a raw snapshot keeps besides provenance, by header text.
PAGE_COLUMNS = (
    "Month", "Options", "Charts", "Last", "Change", "Prior Settle", "Open", "High", "Low",
    "Volume", "Hi / Low Limit", "Updated",
)

# Page columns the curve job drops, as normalized names.
UNUSED_COLUMNS = (
    "options", "charts", "last", "change", "open", "high", "low", "volume", "hi_low_limit",
    "collected_timestamp",
)

# The five quote fields a snapshot must carry, as normalized names.
QUOTE_FIELDS = ("metric_id", "month", "prior_settle", "updated", "collected_date")


def display_name(metric: str, overrides: dict[str, str] | None = None) -> str:
    """Published column name of an instrument's price."""
    up = metric.upper()
    return (DISPLAY_OVERRIDES if overrides is None else overrides).get(up, up)


@dataclass(frozen=True)
class CurveSpec:
    instruments: tuple[str, ...] = CORE_INSTRUMENTS
    overrides: dict = field(default_factory=lambda: dict(DISPLAY_OVERRIDES))
    template: tuple[str, ...] = DEFAULT_TEMPLATE
    checked_prices: tuple[str, ...] = CHECKED_PRICES
    source_label: str = SOURCE_LABEL
    per_gallon: dict = field(default_factory=lambda: dict(PER_GALLON))

    def price_headers(self) -> dict[str, str]:
        """Instrument name -> its price column header."""
        return {m: display_name(m, self.overrides) for m in sorted(self.instruments)}


DEFAULT_SPEC = CurveSpec()
