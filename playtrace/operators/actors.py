"""Work out which actors each parsed line is about, and validate their ids.

A line's event code decides how its actors are found: the lookup lists payload
positions for most codes; five codes have a rule of their own; any other code is
unexpected. All three paths are evaluated in one pass: the parsed lines are
joined once with the (broadcast) lookup, a ``CASE`` builds the candidate list of
every line, and ``inline`` turns it into rows. One line can name several actors
and so give several records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import digits_after, drop_trailing_empty, split_parts
from ..profile import DEFAULT, Profile
from .parse import (
    ERR_DEPENDENT,
    ERR_FIELD_MISSING,
    ERR_ITEM_RULE,
    ERR_MAIL_RULE,
    ERR_NOT_AN_ACTOR,
    ERR_SALE_RULE,
    ERR_SHOP_RULE,
    ERR_TRADE_SALE_RULE,
    ERR_UNEXPECTED,
)

SOURCE_LOOKUP = "lookup"
SOURCE_RULE = "rule"
SOURCE_DEPENDENT = "dependent"

RECORD_COLUMNS = [
    "line_id", "slot", "role", "role_err", "line", "ts_text", "code", "payload", "ts_err", "code_err", "payload_err",
]

def _rule_columns(profile: Profile) -> tuple[Column, Column, Column]:
    """Per-code rules for codes absent from the lookup, as three scalar columns.

    Returns ``(first, second, error)``: the candidate of slot 0 (null when the
    rule fails), the candidate of slot 1 (only a sale between two players has
    one) and the error code the rule raises when slot 0 has no candidate. Reads
    the projected columns ``_fields`` (payload fields), ``_pieces`` (the line
    split on ``[``, item lines only) and ``_tokens`` (the payload split on single
    spaces, mail lines only) and the ids after ``key=`` (``_player``,
    ``_seller``, ``_buyer``, ``_shopper``), each extracted once per row of its
    own code. Scalar columns keep the generated code small.
    """
    fields = F.col("_fields")
    n_fields = F.size(fields)
    field0, field1 = F.get(fields, 0), F.get(fields, 1)
    pieces = F.size(F.col("_pieces"))
    tokens = F.col("_tokens")
    code, channel = F.col("code"), F.col("channel")

    item = F.when((pieces == 5) & (n_fields >= 1), field0).when((pieces != 5) & (n_fields >= 3), field1)
    mail = F.when(F.size(tokens) >= 3, F.get(tokens, 1))
    none = F.lit(None).cast("string")

    if profile.literal:
        # The original compares the channel together with its "INFO|" prefix, so
        # neither sale code ever finds an actor.
        sale, trade_first, trade_second = none, none, none
    else:
        sale = F.when(channel == "SALE", F.col("_player")).when(channel == "PLAYER", field0)
        seller, buyer = F.col("_seller"), F.col("_buyer")
        both = (channel == "SALE") & seller.isNotNull() & buyer.isNotNull()
        trade_first = F.when(both, seller).when(channel == "PLAYER", field0)
        trade_second = F.when(both, buyer)

    first = (
        F.when(code == profile.item_code, item)
        .when(code == profile.shop_code, F.col("_shopper"))
        .when(code == profile.mail_code, mail)
        .when(code == profile.sale_code, sale)
        .when(code == profile.trade_sale_code, trade_first)
    )
    second = F.when(code == profile.trade_sale_code, trade_second)
    error = (
        F.when(code == profile.item_code, F.lit(ERR_ITEM_RULE))
        .when(code == profile.shop_code, F.lit(ERR_SHOP_RULE))
        .when(code == profile.mail_code, F.lit(ERR_MAIL_RULE))
        .when(code == profile.sale_code, F.lit(ERR_SALE_RULE))
        .when(code == profile.trade_sale_code, F.lit(ERR_TRADE_SALE_RULE))
        .otherwise(F.lit(ERR_UNEXPECTED))
    )
    return first, second, error


_KEY_ID_COLUMNS = ["_player", "_seller", "_buyer", "_shopper"]


def _key_ids(by_rule: Column, profile: Profile) -> list[Column]:
    """The ``key=`` ids the rules read, extracted only on the lines of their code."""
    code, sale = F.col("code"), F.col("channel") == "SALE"
    trade = by_rule & (code == profile.trade_sale_code) & sale
    return [
        F.when(by_rule & (code == profile.sale_code) & sale, digits_after("payload", "PlayerId")).alias("_player"),
        F.when(trade, digits_after("payload", "SellerId")).alias("_seller"),
        F.when(trade, digits_after("payload", "BuyerId")).alias("_buyer"),
        F.when(by_rule & (code == profile.shop_code), digits_after("payload", "playerId")).alias("_shopper"),
    ]


def lookup_slots(lookup: DataFrame) -> DataFrame:
    """Number each code's lookup rows 0, 1, ... by ascending position."""
    w = Window.partitionBy("code").orderBy("field_index")
    return lookup.select("code", "field_index", (F.row_number().over(w) - 1).cast("int").alias("slot"))


def candidates(parsed: DataFrame, lookup: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """All actor candidates of all lines, with the path that produced them.

    Output: the parsed columns plus ``source`` (``lookup``, ``rule`` or
    ``dependent``), ``field_index`` (lookup rows only), ``slot``, ``candidate``
    and ``cand_err``. Lines lacking a code or a payload give one ``dependent`` row.
    ``lookup`` should come from :func:`playtrace.sources.lookup.read_actor_lookup`,
    which broadcasts it when its size allows.
    """
    slots = lookup_slots(lookup)
    attributable = F.col("code").isNotNull() & F.col("payload").isNotNull()
    # Lines without code or payload never match (null code), lines of codes in
    # the lookup match once per lookup row, other lines match nothing.
    joined = parsed.join(
        slots.withColumnRenamed("code", "_lookup_code").withColumnRenamed("slot", "_lookup_slot"),
        attributable & (parsed["code"] == F.col("_lookup_code")),
        "left",
    )
    base = list(parsed.columns)
    # Each split runs once per row, and only on the lines that need it.
    by_rule = attributable & F.col("field_index").isNull()
    raw = joined.select(
        *base, "field_index", "_lookup_slot",
        F.when(attributable, split_parts("payload", profile.field_separator)).alias("_fparts"),
        F.when(by_rule & (F.col("code") == profile.item_code), split_parts("line", "[")).alias("_pparts"),
        F.when(by_rule & (F.col("code") == profile.mail_code), split_parts("payload", " ")).alias("_tparts"),
        *_key_ids(by_rule, profile),
    )
    split = raw.select(
        *base, "field_index", "_lookup_slot", *_KEY_ID_COLUMNS,
        drop_trailing_empty("_fparts", "payload").alias("_fields"),
        drop_trailing_empty("_pparts", "line").alias("_pieces"),
        drop_trailing_empty("_tparts", "payload").alias("_tokens"),
    )
    source = (
        F.when(~attributable, F.lit(SOURCE_DEPENDENT))
        .when(F.col("field_index").isNotNull(), F.lit(SOURCE_LOOKUP))
        .otherwise(F.lit(SOURCE_RULE))
    )
    rule_first, rule_second, rule_error = _rule_columns(profile)
    from_lookup = F.get(F.col("_fields"), F.col("field_index"))
    chosen = split.select(
        *base, source.alias("source"), "field_index", "_lookup_slot",
        F.when(~attributable, F.lit(None).cast("string"))
        .when(F.col("field_index").isNotNull(), from_lookup)
        .otherwise(rule_first).alias("_first"),
        F.when(attributable & F.col("field_index").isNull(), rule_second).alias("_second"),
        F.when(~attributable, F.lit(ERR_DEPENDENT))
        .when(F.col("field_index").isNotNull(), F.lit(ERR_FIELD_MISSING))
        .otherwise(rule_error).alias("_error"),
    )
    slot0 = F.struct(F.lit(0).alias("slot"), F.col("_first").alias("candidate"),
                     F.when(F.col("_first").isNull(), F.col("_error")).cast("int").alias("cand_err"))
    slot1 = F.struct(F.lit(1).alias("slot"), F.col("_second").alias("candidate"),
                     F.lit(None).cast("int").alias("cand_err"))
    cands = F.when(F.col("_second").isNotNull(), F.array(slot0, slot1)).otherwise(F.array(slot0))
    exploded = chosen.select(*base, "source", "field_index", "_lookup_slot", F.inline(cands))
    # A lookup row keeps the slot of its lookup position; rule rows keep their own.
    return exploded.select(
        *base,
        "source",
        "field_index",
        F.coalesce("_lookup_slot", "slot").cast("int").alias("slot"),
        "candidate",
        "cand_err",
    )


def attribute_by_lookup(parsed: DataFrame, lookup: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Candidates of lines whose code is in the lookup: one row per lookup row."""
    return candidates(parsed, lookup, profile).filter(F.col("source") == SOURCE_LOOKUP).select(
        "line_id", "slot", "code", "field_index", "candidate", "cand_err"
    )


def attribute_by_rules(parsed: DataFrame, lookup: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Candidates of lines whose code is not in the lookup, by the per-code rules."""
    return candidates(parsed, lookup, profile).filter(F.col("source") == SOURCE_RULE).select(
        "line_id", "slot", "code", "candidate", "cand_err"
    )


def validate_candidates(cands: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Turn candidates into records: an id of 7 to 12 ASCII digits loses its leading
    zeros; anything else is error 115, and candidate errors carry over."""
    cand = F.col("candidate")
    is_id = cand.rlike(r"^[0-9]{7,12}\z")
    role = F.when(F.col("cand_err").isNull() & is_id, cand.cast("long").cast("string"))
    err = F.coalesce(F.col("cand_err"), F.when(~is_id, F.lit(ERR_NOT_AN_ACTOR)))
    if profile.literal:
        # The original passes errors around as three-digit strings, so a field of
        # exactly three digits is read as that error code.
        err = F.coalesce(
            F.col("cand_err"),
            F.when(cand.rlike(r"^[0-9]{3}\z"), cand.cast("int")),
            F.when(~is_id, F.lit(ERR_NOT_AN_ACTOR)),
        )
    return cands.select(
        "line_id", "slot", role.alias("role"), err.cast("int").alias("role_err"),
        "line", "ts_text", "code", "payload", "ts_err", "code_err", "payload_err",
    )


def validate_actors(parsed: DataFrame, lookup: DataFrame, profile: Profile = DEFAULT) -> DataFrame:
    """Records: one per actor candidate of every line, each with its four error columns."""
    return validate_candidates(candidates(parsed, lookup, profile), profile)
