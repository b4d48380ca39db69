"""Filtering pages by their URLs, with hand-kept rules and mined ones.

Hand-kept rules name a host and a path and decide all URLs below them. For the
others, rules are mined. A model learned from documents of known quality judges
what each page says; Spark's FP-growth finds combinations of URL tokens that often
occur, and those that nearly always go with one judgement become rules. A URL has at most eight tokens, so a page supports at most
256 combinations and the minimum support bounds the number of rules, however
many pages there are.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import cut_lineage
from .language_id import LanguageModel, fit_sample
from .sampling import sample_of_each
from .text import ascii_lower

BLOCK, ALLOW = "block", "allow"
_VERDICT = "verdict="
_MARKUP = re.compile(r"(?is)<(script|style)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; else empty."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """From the end of the host up to ``?`` or ``#``; empty where there is no host part."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the rules (``host/path`` to verdict) that covers a URL, or null.

    A rule covers its host and all subdomains, where the path begins with the rule's.
    """
    found = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, _, rest = rule.partition("/")
        below = (host == name) | host.endswith(f".{name}")
        found.append(F.when(below & path.startswith(f"/{rest}"), F.lit(rule)))
    return F.coalesce(*found, F.lit(None).cast("string"))


def url_tokens(url: Column) -> Column:
    """Up to eight distinct tokens: domain parts, first folder, file type, query and fragment."""
    host, path = url_host(url), url_path(url)
    labels = F.split(host, r"\.")
    name = F.regexp_replace(F.element_at(labels, 1), "[0-9]+", "0")
    folder = F.regexp_extract(path, r"^/([^/]+)/", 1)
    kind = F.regexp_extract(path, r"\.([A-Za-z0-9]{1,5})$", 1)
    query = F.regexp_extract(url, r"\?([^=&#]*)", 1)
    tokens = F.array(
        F.concat(F.lit("top="), F.element_at(labels, -1)),
        F.concat(F.lit("site="), F.array_join(F.slice(labels, -F.least(F.lit(2), F.size(labels)), 2), ".")),
        F.concat(F.lit("name="), name),
        F.concat(F.lit("depth="), F.least(F.size(labels), F.lit(6)).cast("string")),
        F.when(folder != "", F.concat(F.lit("folder="), folder)),
        F.when(kind != "", F.concat(F.lit("type="), kind)),
        F.when(query != "", F.concat(F.lit("query="), query)),
        F.when(url.contains("#"), F.lit("fragment")),
    )
    return F.when(host != "", F.array_distinct(F.array_compact(tokens))).otherwise(F.array().cast("array<string>"))


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = 6000) -> LanguageModel | None:
    """A model that tells wanted texts from unwanted ones, from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, quality``).

    About ``most`` labels are drawn first and sent to where the texts are, so no text is moved to find its label.
    """
    verdict = F.when(F.col("quality") == 1, F.lit(ALLOW)).when(F.col("quality") == 0, F.lit(BLOCK))
    judged = labels.select("doc_id", verdict.alias("lang")).filter("lang IS NOT NULL")
    return fit_sample(docs.select("doc_id", "text").join(F.broadcast(sample_of_each(judged, "lang", most)), "doc_id"))


def judge_contents(pages: DataFrame, model: LanguageModel | None, html_col: str = "html") -> DataFrame:
    """``pages`` with ``judged`` in place of ``html_col``: the verdict on the text that a page shows, null without any."""
    kept = pages.drop(html_col, "judged")
    columns = kept.columns

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for source in batch[html_col]:
                text = " ".join(html.unescape(_MARKUP.sub(" ", source or "")).split())
                found.append(model.languages[int(model.scores(text).argmax())] if model and text else None)
            yield batch[columns].assign(judged=pd.Series(found, index=batch.index, dtype=object))

    return pages.select(*columns, html_col).mapInPandas(run, kept.withColumn("judged", F.lit("").cast("string")).schema)


def mine_url_rules(labelled: DataFrame, min_support: float = 0.002, min_confidence: float = 0.8) -> DataFrame:
    """Rules ``tokens, verdict, confidence, support`` from pages with ``tokens`` and a ``verdict``."""
    baskets = labelled.filter("size(tokens) > 0 AND verdict IS NOT NULL").select(
        F.array_append("tokens", F.concat(F.lit(_VERDICT), "verdict")).alias("items")
    )
    rules = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    return rules.filter(F.col("consequent")[0].startswith(_VERDICT)).select(
        F.col("antecedent").alias("tokens"),
        F.replace(F.col("consequent")[0], F.lit(_VERDICT), F.lit("")).alias("verdict"),
        "confidence", "support",
    )


def rules_against_default(rules: DataFrame) -> DataFrame:
    """The blocking rules, and the allowing ones that make an exception from one of them.

    Pages are allowed anyway, so a broad rule that allows must not outweigh a
    narrower one that blocks.
    """
    rules = cut_lineage(rules)
    blocking = rules.filter(F.col("verdict") == BLOCK)
    broader = blocking.select(F.col("tokens").alias("within"))
    exceptions = rules.filter(F.col("verdict") == ALLOW).join(broader, F.size(F.array_except("within", "tokens")) == 0, "left_semi")
    return blocking.unionByName(exceptions)


def judge_by_rules(tokens: DataFrame, rules: DataFrame) -> DataFrame:
    """``tokens, mined`` for each distinct token set: the verdict of the most reliable rule within it.

    Every rule is listed under one of its tokens, the one with the fewest rules,
    and is looked at only for sets that have this token.
    """
    numbered = rules.withColumn("rule_tokens", F.array_sort("tokens")).drop("tokens")
    uses = numbered.select(F.explode("rule_tokens").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    index = (
        numbered.select("*", F.explode("rule_tokens").alias("token")).join(uses, "token")
        .groupBy("rule_tokens", "verdict", "confidence", "support")
        .agg(F.min(F.struct("uses", "token"))["token"].alias("token"))
    )
    sets = tokens.select("tokens").distinct()
    strength = F.struct("confidence", "support", F.size("rule_tokens").alias("n"), "verdict")
    return (
        sets.select("tokens", F.explode("tokens").alias("token")).join(index, "token")
        .filter(F.size(F.array_except("rule_tokens", "tokens")) == 0)
        .groupBy("tokens").agg(F.max(strength)["verdict"].alias("mined"))
    )


def filter_urls(
    pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", judged_col: str | None = None
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    Pages that a hand-kept rule covers get its verdict. Rules for the others are
    mined from ``judged_col``, which holds verdicts on what the pages say; without
    it, none are. The hand-kept rules are no evidence for pages beyond them. A page
    that no rule of either kind covers is allowed, as is a null URL or one without
    ``://``. Other columns are ignored; repeated rows are judged each.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), url_host(url).alias("host"), url_path(url).alias("path"), url_tokens(url).alias("tokens"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdicts = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    rows = rows.withColumn("given", verdicts)
    if judged_col is None:
        judged = rows.select("tokens", F.lit(None).cast("string").alias("mined")).limit(0)
    else:
        mined = mine_url_rules(pages.select(url_tokens(url).alias("tokens"), F.col(judged_col).alias("verdict")))
        judged = judge_by_rules(rows.filter("given IS NULL"), rules_against_default(mined))
    return rows.join(judged, "tokens", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("given", "mined", F.lit(ALLOW)).alias("verdict")
    )
