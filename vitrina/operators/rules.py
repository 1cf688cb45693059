"""Rule packs as data: brand dictionaries and keyword category rules.

Rule tables are small configuration tables. They are read once on the Spark driver behind
an explicit row-count check and compiled into one native column expression (ordered
``CASE WHEN`` over ``contains``), so classification runs inside whole-stage code generation
with no join and no Python. Packs beyond that size, such as mined or imported keyword lists,
are applied by ``first_match_by_join``, which gives the same labels.
"""

from __future__ import annotations

from collections import OrderedDict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Most rule rows compiled into one expression; larger packs are refused, not truncated.
MAX_RULES = 20000
# Characters in a run by which texts are indexed for keywords.
GRAM = 3


def collect_rules(df: DataFrame, max_rows: int = MAX_RULES) -> list[dict]:
    """Rows of a rule table as dicts, after checking the table is a small configuration."""
    n = df.count()
    if n > max_rows:
        raise ValueError(f"rule table has {n} rows, more than the {max_rows} that are compiled")
    return [r.asDict() for r in df.collect()]


def brand_packs(df: DataFrame) -> dict[str, list[str]]:
    """pack -> brands in rank order (copies of a (pack, rank) row collapse)."""
    rows = collect_rules(df.dropDuplicates(["pack", "rank"]))
    packs: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        packs.setdefault(r["pack"], []).append((r["rank"], r["brand"]))
    return {p: [b for _, b in sorted(v)] for p, v in packs.items()}


def first_brand(upper_name: Column, brands: list[str]) -> Column:
    """The first brand of the list found anywhere in the name (no word boundaries)."""
    out = F.lit(None).cast("string")
    for b in reversed(brands):
        out = F.when(upper_name.contains(b), F.lit(b)).otherwise(out)
    return out


def pack_brand(store: Column, upper_name: Column, packs: dict[str, list[str]]) -> Column:
    """Brand from the pack of the store (pack = lower-case store name); null without a pack."""
    out = F.lit(None).cast("string")
    for pack, brands in packs.items():
        out = F.when(F.lower(store) == pack, first_brand(upper_name, brands)).otherwise(out)
    return out


def quote_literal(text: str) -> str:
    """``text`` as a Java regex that matches it literally (as ``Pattern.quote`` does)."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _any_hit(txt: Column, keywords: list[str]) -> Column:
    """True when any keyword is a substring of ``txt``; '' hits everything, and otherwise a
    null text gives null.

    One regex alternation instead of a chain of ``contains``, so ``txt`` appears once in
    the expression however many keywords a rule has.
    """
    if not keywords:
        return F.lit(False)
    if "" in keywords:
        return F.lit(True)
    alternation = "|".join(quote_literal(k) for k in dict.fromkeys(keywords))
    return txt.rlike(alternation)


def ranked_labels(rules: list[dict]) -> list[tuple[int, str, list[str]]]:
    """(rank, label, keywords) groups in rank order; one label per rank."""
    groups: "OrderedDict[tuple[int, str], list[str]]" = OrderedDict()
    for r in sorted(rules, key=lambda r: (r["rank"], r["rule_id"])):
        groups.setdefault((r["rank"], r["label"]), []).append(r["keyword"] or "")
    return [(rank, label, kws) for (rank, label), kws in groups.items()]


def first_match(txt: Column, rules: list[dict], default: str | None = None) -> Column:
    """Label of the lowest-rank rule whose keyword is in the text ('' matches all)."""
    out = F.lit(default).cast("string")
    for _, label, kws in reversed(ranked_labels(rules)):
        out = F.when(_any_hit(txt, kws), F.lit(label)).otherwise(out)
    return out


def keyword_hits(txt: Column, rules: list[dict]) -> Column:
    """Array of struct(rule_id, pack, label) of every rule whose keyword is in the text."""
    if not rules:
        return F.array().cast("array<struct<rule_id:bigint,pack:string,label:string>>")
    items = [
        F.struct(F.lit(r["rule_id"]).cast("bigint").alias("rule_id"), F.lit(r["pack"]).alias("pack"),
                 F.lit(r["label"]).alias("label"), F.lit(r["keyword"] or "").alias("kw"))
        for r in rules
    ]
    hit = F.filter(F.array(*items), lambda x: (x["kw"] == "") | txt.contains(x["kw"]))
    return F.transform(hit, lambda x: F.struct(x["rule_id"].alias("rule_id"),
                                               x["pack"].alias("pack"), x["label"].alias("label")))


def _grams(text: Column, size: int) -> Column:
    """The distinct runs of ``size`` characters in ``text``; none where it is shorter or null."""
    starts = F.sequence(F.lit(1), F.length(text) - size + 1)
    runs = F.array_distinct(F.transform(starts, lambda i: text.substr(i, F.lit(size))))
    return F.when(F.length(text) >= size, runs).otherwise(F.array().cast("array<string>"))


def texts_with_keywords(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """``texts(text)`` and ``keywords(keyword)``, each distinct -> ``(text, keyword)`` for every
    non-empty keyword that is a substring of a text.

    The texts are indexed by their runs of three characters. A keyword looks only at the texts
    with its rarest run, so neither table has a size limit and they are never paired in full.
    """
    words = keywords.where("keyword <> ''").withColumn("size", F.least(F.length("keyword"), F.lit(GRAM)))
    sizes = sorted(r["size"] for r in words.select("size").distinct().collect())
    if not sizes:
        return texts.select("text", F.lit(None).cast("string").alias("keyword")).where(F.lit(False))
    index = texts.select("text", F.explode(F.concat(*[_grams(F.col("text"), n) for n in sizes])).alias("gram"))
    own = F.lit(None).cast("array<string>")
    for n in sizes:
        own = F.when(F.col("size") == n, _grams(F.col("keyword"), n)).otherwise(own)
    common = index.groupBy("gram").count()
    rarest = (
        words.select("keyword", F.explode(own).alias("gram")).join(common, "gram", "left")
        .groupBy("keyword").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "gram"))["gram"].alias("gram"))
    )
    return index.join(rarest, "gram").where(F.contains("text", "keyword")).select("text", "keyword")


def first_match_by_join(items: DataFrame, text_col: str, id_col: str, rules: DataFrame) -> DataFrame:
    """Same answer as ``first_match`` with the rules joined as a table of any size."""
    ranked = rules.select(F.coalesce("keyword", F.lit("")).alias("keyword"), F.struct("rank", "label").alias("rule"))
    ranked = ranked.groupBy("keyword").agg(F.min("rule").alias("rule"))
    # A rule with an empty keyword takes every item that no earlier rule takes.
    rest = ranked.where("keyword = ''").select("rule.*").first()
    items = items.select(id_col, F.col(text_col).alias("text"))
    hits = texts_with_keywords(items.where("text is not null").select("text").distinct(), ranked.select("keyword"))
    best = hits.join(ranked, "keyword").groupBy("text").agg(F.min("rule").alias("rule"))
    rule = F.col("rule")
    if rest is not None:
        kind = ranked.schema["rule"].dataType
        rule = F.least(rule, F.struct(F.lit(rest["rank"]).alias("rank"), F.lit(rest["label"]).alias("label")).cast(kind))
    return items.join(best, "text", "left").select(id_col, rule["label"].alias("label"))
