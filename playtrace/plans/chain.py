"""The job's stages as one lazy chain of DataFrames.

:class:`SegmentChain` wires the operators together: raw lines and the lookup in,
records, events, team intervals, streams, segments and reports out. Each stage
is built on first use and cached on the object, so asking for several outputs
shares one logical plan. Nothing runs until an action; optional materialisation
(:meth:`SegmentChain.materialize`) cuts the lineage at the stages that
several outputs read, by writing them to the session's checkpoint directory.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import actors, parse, reports, segments, teams
from ..profile import DEFAULT, Profile
from .workspace import cut_lineage

STREAM_PERSONAL = "personal"
STREAM_TEAM = "team"


@dataclass
class SegmentChain:
    """All stages of segmenting one log.

    ``lines``: ``line_id, line`` with trimmed lines. ``lookup``: a validated actor
    lookup (see :mod:`playtrace.sources.lookup`).
    """

    lines: DataFrame | None
    lookup: DataFrame | None
    profile: Profile = DEFAULT
    cut: Callable[[DataFrame], DataFrame] | None = None
    _overrides: dict = field(default_factory=dict, repr=False)

    @classmethod
    def from_records(cls, records: DataFrame, profile: Profile = DEFAULT) -> "SegmentChain":
        """A chain that starts at already attributed records."""
        chain = cls(None, None, profile)
        chain._overrides["records"] = records
        return chain

    @classmethod
    def from_events(cls, events: DataFrame, team_instances: DataFrame, profile: Profile = DEFAULT) -> "SegmentChain":
        """A chain that starts at valid events and a known set of team instances."""
        chain = cls(None, None, profile)
        # Given events are the caller's to materialise; team instances come with them.
        chain._overrides.update(events=events, team_instances=team_instances, events_pinned=True)
        return chain

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Materialise ``df`` with the chain's lineage cut (a reliable checkpoint by default)."""
        return (self.cut or cut_lineage)(df)

    def pin(self, name: str) -> DataFrame:
        """Materialise one stage and let every later stage read the copy."""
        self._overrides[name] = self.checkpoint(getattr(self, name))
        return self._overrides[name]

    def _get(self, name: str, build):
        if name not in self._overrides:
            self._overrides[name] = build()
        return self._overrides[name]

    # -- parsing and attribution ------------------------------------------------
    @property
    def parsed(self) -> DataFrame:
        return self._get("parsed", lambda: parse.parse_log(self.lines, self.profile))

    @property
    def candidates(self) -> DataFrame:
        return self._get("candidates", lambda: actors.candidates(self.parsed, self.lookup, self.profile))

    @property
    def records(self) -> DataFrame:
        return self._get("records", lambda: actors.validate_candidates(self.candidates, self.profile))

    @property
    def flagged(self) -> DataFrame:
        return parse.flag_records(self.records)

    @property
    def events(self) -> DataFrame:
        return self._get("events", lambda: parse.valid_events(self.records))

    @property
    def rejects(self) -> DataFrame:
        return parse.rejected_records(self.records)

    # -- teams --------------------------------------------------------------------
    @property
    def entries(self) -> DataFrame:
        return teams.instance_entries(self.events, self.profile)

    @property
    def team_instances(self) -> DataFrame:
        return self._get("team_instances", lambda: teams.team_instances(self.events, self.profile))

    # Team transitions and intervals are small (map entries and exits of team
    # instances only) and each is read by several later stages; they are
    # checkpointed so those stages do not re-derive them from the log.
    @property
    def transitions(self) -> DataFrame:
        def build() -> DataFrame:
            # Team instances, transitions and tagging all read the events: derive them once.
            if not self._overrides.get("events_pinned"):
                self.pin("events")
                self._overrides["events_pinned"] = True
                self._overrides.pop("team_instances", None)
            return self.checkpoint(teams.team_transitions(self.events, self.team_instances, self.profile))

        return self._get("transitions", build)

    @property
    def intervals(self) -> DataFrame:
        return self._get("intervals", lambda: self.checkpoint(teams.team_intervals(self.transitions, self.profile)))

    @property
    def tagged(self) -> DataFrame:
        def build() -> DataFrame:
            intervals = self.intervals  # first: building it pins the events read below
            return teams.tag_team_scope(self.events, intervals, self.profile)

        return self._get("tagged", build)

    def _shared_tagged(self) -> DataFrame:
        # The streams feed nested running aggregates, each reading its input
        # twice (rows and per-slice totals): tag the events once.
        if not self._overrides.get("tagged_pinned"):
            self.pin("tagged")
            self._overrides["tagged_pinned"] = True
        return self.tagged

    @property
    def personal(self) -> DataFrame:
        return teams.split_streams(self._shared_tagged())[0]

    @property
    def team(self) -> DataFrame:
        return teams.split_streams(self._shared_tagged())[1]

    # -- segments -----------------------------------------------------------------
    @property
    def grade_events(self) -> DataFrame:
        return self._get("grade_events", lambda: segments.grade_segment_events(self.personal, self.profile))

    @property
    def team_events(self) -> DataFrame:
        return self._get("team_events", lambda: segments.team_segment_events(self.team, self.profile))

    @property
    def grade_segments(self) -> DataFrame:
        return segments.pack_segments(self.grade_events)

    @property
    def team_segments(self) -> DataFrame:
        return segments.pack_segments(self.team_events)

    def all_segments(self) -> DataFrame:
        """Personal and team segments with a ``stream`` column."""
        return self.grade_segments.select(F.lit(STREAM_PERSONAL).alias("stream"), "*").unionByName(
            self.team_segments.select(F.lit(STREAM_TEAM).alias("stream"), "*")
        )

    def segment_sizes(self) -> DataFrame:
        """Size and span of every personal and team segment."""
        cols = ["stream", "role", "segment_no", "mark", "events", "start_ms", "end_ms", "span_ms"]
        personal = segments.segment_stats(self.grade_events).withColumn("stream", F.lit(STREAM_PERSONAL))
        team = segments.segment_stats(self.team_events).withColumn("stream", F.lit(STREAM_TEAM))
        return personal.select(*cols).unionByName(team.select(*cols))

    # -- reports ------------------------------------------------------------------
    def stage_counts(self) -> DataFrame:
        """Funnel report: one ``stage, n`` row per stage of the job.

        One pass over the tagged events counts everything about actors. Segments
        are counted without being cut: k boundaries of an actor give k - 1.
        """
        team = F.col("is_team")
        actors = self.tagged.groupBy("role").agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(~team).alias("personal"),
            F.count_if(team).alias("team"),
            F.count_if(~team & segments.is_grade_boundary(self.profile)).alias("grade_cuts"),
            F.count_if(team & segments.is_team_boundary(self.profile)).alias("team_cuts"),
        )
        counts = {
            "valid_records": F.sum("events"),
            "actors": F.count(F.lit(1)),
            "personal_actors": F.count_if(F.col("personal") > 0),
            "team_actors": F.count_if(F.col("team") > 0),
            "grade_segments": F.sum(F.greatest(F.col("grade_cuts") - 1, F.lit(0))),
            "team_segments": F.sum(F.greatest(F.col("team_cuts") - 1, F.lit(0))),
        }
        others = {"records": self.records, "team_instances": self.team_instances}
        if self.profile.literal:
            # Actors with a team enter and a team leave, team stream or not.
            del counts["team_actors"]
            kinds = self.transitions.groupBy("role").agg(F.count_distinct("kind").alias("k"))
            others["team_actors"] = kinds.filter(F.col("k") == 2)
        totals = F.array(*[
            F.struct(F.lit(stage).alias("stage"), F.coalesce(n, F.lit(0)).cast("long").alias("n")) for stage, n in counts.items()
        ])
        out = actors.agg(totals.alias("totals")).select(F.inline("totals"))
        for stage, df in others.items():
            out = out.unionByName(df.agg(F.lit(stage).alias("stage"), F.count(F.lit(1)).alias("n")))
        return out

    def reject_summary(self) -> DataFrame:
        return reports.reject_summary(self.records)

    def code_counts(self) -> DataFrame:
        return reports.code_counts(self.events)

    # -- materialisation ----------------------------------------------------------
    def materialize(self) -> "SegmentChain":
        """Also cut the lineage at ``records``, ``events`` and ``tagged``, the large stages several outputs read.

        Cuts go to the session's reliable checkpoint folder, so a lost executor
        never forces re-parsing the log, and each output is a short plan.
        """
        self.pin("records")
        for name in ("events", "team_instances", "transitions", "intervals", "tagged", "grade_events", "team_events"):
            self._overrides.pop(name, None)
        # Many stages read the events, which are much narrower than the records.
        self.pin("events")
        self._overrides["events_pinned"] = True
        self.pin("tagged")
        self._overrides["tagged_pinned"] = True
        return self
