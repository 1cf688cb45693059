"""Benchmark passages in training documents, found by winnowed fingerprints.

A text is read as overlapping k-grams of words. In every run of ``window - k + 1`` k-grams
the smallest hash is its fingerprint, so any two texts that share ``window`` words share the
fingerprint of that window: nothing longer is ever missed. Documents and benchmark items
meet on fingerprints alone; only windows whose fingerprint met are compared word for word.
Everything is column expressions and joins, run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.corpus import ascii_lower, attach, bind

WINDOW = 13
GRAM = 5

# ASCII characters that are neither letters nor digits separate words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Lower-case runs of letters, digits and non-ASCII characters; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def _spans(n: Column, width: int) -> Column:
    """Starts 1.. of the spans of ``width`` among ``n`` places; empty when there are none."""
    return F.when(n >= width, F.sequence(F.lit(1), n - width + 1)).otherwise(F.array().cast("array<int>"))


def _hashes(w: Column, width: int) -> Column:
    return F.transform(_spans(F.size(w), width), lambda i: F.xxhash64(F.slice(w, i, width)))


def fingerprints(w: Column, window: int, gram: int) -> Column:
    """The fingerprint of each window of ``window`` words, in order of the windows."""
    run = window - gram + 1
    return bind(_hashes(w, gram), lambda g: F.transform(
        _spans(F.size(g), run), lambda i: F.array_min(F.slice(g, i, run))))


def _marks(w: Column, window: int, gram: int, short: list[int]) -> dict[int, Column]:
    """Fingerprints by window length: whole windows, and the lengths of shorter items."""
    return {window: fingerprints(w, window, gram)} | {n: _hashes(w, n) for n in short}


def _placed(marks: Column, width: int) -> Column:
    return F.transform(marks, lambda m, i: F.struct(
        (i + 1).alias("at"), F.lit(width).alias("len"), m.alias("mark")))


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, gram: int = GRAM,
    share: int = 20,
) -> DataFrame:
    """One row per document: ``id, n_words, n_hit, items, contaminated``.

    A window is ``window`` consecutive words of an item; a shorter item is one window, an
    item without words none. A document word inside any occurrence of a window is hit;
    ``items`` lists the items with occurring windows, sorted as text; an item with a null id
    hits words like any other but isn't listed. A document is contaminated when at least one
    word in ``share`` is hit. Null texts have no words. Rows with the same id and text are one
    document.
    """
    keys = ["doc", "print"]
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("w"))
    items = items.where(F.size("w") > 0)
    # At most window - 1 numbers.
    short = sorted(r.n for r in items.where(F.size("w") < window).select(F.size("w").alias("n")).distinct().collect())

    def windows(rows: DataFrame, own: list[str], wanted=None, whole: bool = False) -> DataFrame:
        """Rows (own, at, len, mark, span) of each window, or of those whose mark is wanted."""
        def of(w: Column) -> Column:
            parts = []
            for n, marks in _marks(w, window, gram, short).items():
                made = _placed(marks, n)
                if whole and n != window:
                    made = F.when(F.size(w) == n, made).otherwise(F.slice(made, 1, 0))
                parts.append(made)
            found = F.concat(*parts)
            if wanted is not None:
                found = F.filter(found, lambda m: F.array_contains(wanted, m["mark"]))
            return F.transform(found, lambda m: F.struct(
                m["at"].alias("at"), m["len"].alias("len"), m["mark"].alias("mark"),
                F.array_join(F.slice(w, m["at"], m["len"]), " ").alias("span")))
        return rows.select(*own, F.explode(bind(F.col("w"), of)).alias("m")).select(*own, "m.*")

    tested = windows(items, ["item"], whole=True).select("item", "len", "mark", "span").distinct()
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text).alias("print"), text.alias("body"))
    prints = keyed.select(*keys, F.explode(F.array_distinct(bind(
        words(F.col("body")), lambda w: F.concat(*_marks(w, window, gram, short).values())))).alias("mark"))
    met = prints.join(tested.select("mark").distinct(), "mark").groupBy(*keys).agg(F.collect_set("mark").alias("met"))

    near = attach(keyed, met, keys, "inner").select(*keys, "met", words(F.col("body")).alias("w"))
    hits = windows(near, keys, wanted=F.col("met")).join(tested, ["len", "mark", "span"])
    # Places of a document are at most its words: count those that its windows cover.
    places = hits.select(*keys, "at", "len").distinct().groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("at", "len"))).alias("at"))
    covered = F.aggregate("at", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, m: F.struct(
        (s["n"] + F.greatest(m["at"] + m["len"] - 1 - F.greatest(s["end"], m["at"] - 1), F.lit(0))).alias("n"),
        F.greatest(s["end"], m["at"] + m["len"] - 1).alias("end")), lambda s: s["n"])
    named = hits.select(*keys, "item").distinct().groupBy(*keys).agg(F.sort_array(F.collect_list("item")).alias("items"))
    found = attach(places.select(*keys, covered.cast("long").alias("n_hit")), named, keys)

    counted = keyed.select(*keys, F.size(words(F.col("body"))).cast("long").alias("n_words")).distinct()
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return attach(counted, found, keys).select(
        F.col("doc").alias(id_col), "print", "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (share * n_hit >= F.col("n_words"))).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without contaminated rows; columns unchanged."""
    bad = contamination(docs, benchmark, id_col, text_col).where("contaminated").select(id_col, F.col("print").alias("__print"))
    keyed = docs.withColumn("__print", F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))))
    return attach(keyed, bad, [id_col, "__print"], "left_anti").drop("__print")
