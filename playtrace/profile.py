"""Settings of a log-segmentation run.

A :class:`Profile` holds every constant the jobs depend on: the event codes that
open and close map visits or raise a grade, where segment marks sit in a
payload, what makes an instance a team instance, and the codes that need a
per-code actor rule. Operators take a profile instead of hard-coding values, so
other server logs with the same line shape can supply their own.
"""

from __future__ import annotations

from dataclasses import dataclass

INTENDED = "intended"
LITERAL = "literal"


@dataclass(frozen=True)
class Profile:
    # Event codes of a grade raise, a map entry and a map exit.
    level_up_code: str = "5300125"
    enter_code: str = "5300055"
    leave_code: str = "5300060"
    # Positions of the segment mark in the opening event's payload, counted on a
    # split by ``mark_separator`` (a single comma in the server's layout).
    grade_mark_index: int = 2
    instance_mark_index: int = 13
    mark_separator: str = ","
    # Separator of payload fields.
    field_separator: str = ",,"
    # An instance entered this many times (inclusive) is a team instance.
    team_min_entries: int = 2
    team_max_entries: int = 6
    # Only timestamps of this year are accepted; None accepts any year.
    year: int | None = 2016
    # Codes whose actors are found by a per-code rule rather than by the lookup.
    item_code: str = "5300210"
    shop_code: str = "5300510"
    mail_code: str = "5300581"
    sale_code: str = "5300585"
    trade_sale_code: str = "5300586"
    # "intended" fixes the known defects of the original job; "literal" keeps them,
    # to compare with output that job produced.
    semantics: str = INTENDED
    # An actor with more events than this has its timeline cut into time slices of
    # about this many for ordered work, so one very active actor is spread over many tasks.
    slice_rows: int = 10_000
    # The actor lookup is broadcast when it has at most this many rows.
    lookup_broadcast_max_rows: int = 1_000_000
    # Repeatable sample of unexpected-code records.
    reject_sample_size: int = 100
    reject_sample_seed: int = 11
    # Files per reject dump folder.
    reject_dump_files: int = 10

    def __post_init__(self) -> None:
        if self.semantics not in (INTENDED, LITERAL):
            raise ValueError(f"semantics must be {INTENDED!r} or {LITERAL!r}, got {self.semantics!r}")
        if self.team_min_entries > self.team_max_entries:
            raise ValueError("team_min_entries must not exceed team_max_entries")
        if self.slice_rows <= 0:
            raise ValueError("slice_rows must be positive")

    @property
    def literal(self) -> bool:
        return self.semantics == LITERAL


DEFAULT = Profile()
LITERAL_PROFILE = Profile(semantics=LITERAL)
