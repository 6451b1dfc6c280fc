"""Business rules of the pipeline, kept in one frozen object.

Everything the cleaning, banding, trimming and opportunity steps need as a
constant lives here, so a team can tune a threshold without touching the
operators, and tests can build variants with ``dataclasses.replace``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Band:
    """One size band: surfaces ``min_sqm..max_sqm`` inclusive (``None`` = open)."""

    min_sqm: int
    max_sqm: int | None
    name: str
    factor: float
    basis: str  # 'total' scores the whole price, 'per_sqm' the price per m²


# The five size bands of the portal's price benchmarks: name, surface range in
# m² (inclusive), discount factor applied to the segment average, and whether
# the band is scored on the total price or on the price per m².
DEFAULT_BANDS = (
    Band(0, 50, "0_50", 0.8, "total"),
    Band(51, 70, "51_70", 0.8, "total"),
    Band(71, 90, "71_90", 0.7, "per_sqm"),
    Band(91, 110, "91_110", 0.7, "per_sqm"),
    Band(111, None, "111_500", 0.7, "per_sqm"),
)

# Floor words searched in an advert description before its first "piano":
# each floor number with its Italian ordinal and its "N°" spelling.
FLOOR_WORDS = (
    ("1", "primo", "1°"),
    ("2", "secondo", "2°"),
    ("3", "terzo", "3°"),
    ("4", "quarto", "4°"),
    ("5", "quinto", "5°"),
    ("6", "sesto", "6°"),
    ("7", "settimo", "7°"),
    ("8", "ottavo", "8°"),
    ("9", "nono", "9°"),
    ("10", "dieci", "10°"),
)


@dataclass(frozen=True)
class Rules:
    """Thresholds and vocabularies of one pipeline run."""

    bands: tuple[Band, ...] = DEFAULT_BANDS
    # filter_listings: plausible surface range, inclusive
    min_sqm: int = 10
    max_sqm: int = 1000
    # trimming: prices above the cap go in the first trim, and rows whose
    # deviation from the segment target exceeds the outlier limit are trimmed
    price_cap: int = 10_000_000
    outlier_limit: float = 1.0
    trim_passes: int = 2
    # opportunities: admission limit, then the prune limit that really binds
    admit_limit: float = 10.0
    prune_limit: float = 0.1
    # status and change labels stored in the opportunity state
    status_new: str = "Nuova"
    change_none: str = "0"
    change_cut: str = "RIBASSATO"
    change_rise: str = "RIALZATO"
    change_lost: str = "LOST OPP!"
    # exclusion: description phrases meaning a judicial auction, agency word
    # meaning a court sale, and the condition id of a new build
    auction_phrases: tuple[str, ...] = (" asta ", " giudiziari")
    court_agency_word: str = "Tribunale"
    new_build_condition: str = "1"
    # place defaults of the portal's city
    default_country: str = "Italia"
    default_region: str = "Piemonte"
    default_province: str = "Torino"
    default_city: str = "Torino"
    private_agency: str = "Private"
    # floor resolution
    floor_words: tuple[tuple[str, str, str], ...] = FLOOR_WORDS
    floor_named: tuple[str, ...] = ("Piano Rialzato", "Piano Terra", "Attico")
    floor_unknown: str = "N.A."
    floor_suffixes: tuple[str, ...] = ("° piano, con ascensore", "° piano")
    # crawl: links on a full result page, and the separator between zone code
    # and micro-zone code in a micro-zone name
    page_size: int = 25
    microzone_separator: str = ""
    # largest table broadcast to every task (rows); above it a shuffle join runs
    max_broadcast_rows: int = 200_000

    def band_names(self) -> list[str]:
        return [b.name for b in self.bands]

    def total_basis_bands(self) -> list[str]:
        return [b.name for b in self.bands if b.basis == "total"]


DEFAULT_RULES = Rules()
