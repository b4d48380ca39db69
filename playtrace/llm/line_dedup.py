"""Lines that many documents share: boilerplate, menus, notices.

Every long line becomes a hash of its normalised form and its position; a
grouped count says how many documents hold it and which one keeps it. Only the
positions of dropped lines travel back to the documents, which are put together
again from the stretches between them, so the order of the other lines never
changes and the work grows with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import BLANKS, ascii_lower


def line_key(line: Column) -> Column:
    """The form in which lines are compared: white space at both ends gone, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(BLANKS)))


def drop_shared_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40, min_docs: int = 5
) -> DataFrame:
    """``docs`` with the new text in its text column, plus ``n_lines`` and ``n_dropped``.

    Lines whose key has at least ``min_chars`` code points and occurs in at least
    ``min_docs`` documents go, but for those in the largest id that holds the key.
    Rows that repeat an id count as one document each. A null text counts as one
    empty line and becomes the empty text; so does a text that loses all lines.
    All other columns stay as they are; the two count columns replace columns of
    the same names.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # Two 64-bit hashes, so that different lines do not meet by chance.
    places = F.transform(
        F.transform(F.split(text, "\n", -1), line_key),
        lambda key, at: F.when(
            F.char_length(key) >= min_chars, F.struct(F.xxhash64(key).alias("_a"), F.xxhash64(F.lit(1), key).alias("_b"), at.alias("_at"))
        ),
    )
    keyed = docs.select(
        F.col(id_col).alias("_id"), F.xxhash64(text).alias("_text"), F.array_sort(F.array_compact(places)).alias("_keys")
    )

    def place(key: Column, n: Column) -> Column:
        before = F.get(F.col("_keys"), n - 1)
        again = F.coalesce((before["_a"] == key["_a"]) & (before["_b"] == key["_b"]), F.lit(False))
        return F.struct(key["_a"].alias("_a"), key["_b"].alias("_b"), key["_at"].alias("_at"), (~again).alias("_first"))

    held = keyed.select("_id", "_text", F.inline(F.transform("_keys", place)))
    shared = (
        held.groupBy("_a", "_b").agg(F.count_if("_first").alias("_docs"), F.max("_id").alias("_owner"))
        .filter(F.col("_docs") >= min_docs).drop("_docs")
    )
    dropped = (
        held.join(shared, ["_a", "_b"]).filter(F.col("_id") < F.col("_owner"))
        .groupBy("_id", "_text").agg(F.array_sort(F.collect_set("_at")).alias("_dropped"))
    )

    joined = docs.join(dropped, (docs[id_col] == dropped["_id"]) & (F.xxhash64(text) == dropped["_text"]), "left")
    split = joined.withColumn("_lines", F.split(text, "\n", -1)).withColumn(
        "_cuts", F.concat(F.array(F.lit(-1)), "_dropped", F.array(F.size("_lines")))
    )
    # What stays are the stretches between dropped lines.
    def cut(n: Column) -> Column:
        return F.get(F.col("_cuts"), n)

    stay = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("_cuts") - 1), lambda n: F.slice("_lines", cut(n - 1) + 2, cut(n) - cut(n - 1) - 1)
    ))
    counts = {
        "n_lines": F.size("_lines").cast("long"),
        "n_dropped": F.when(F.col("_dropped").isNull(), 0).otherwise(F.size("_dropped")).cast("long"),
    }
    kept = F.when(F.col("_dropped").isNull(), text).otherwise(F.array_join(stay, "\n"))
    values = {**{c: F.col(f"`{c}`") for c in docs.columns}, text_col: kept, **counts}
    return split.select(*[value.alias(name) for name, value in values.items()])
